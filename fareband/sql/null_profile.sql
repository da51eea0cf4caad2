WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT side, count(*) AS rows, count(*) FILTER (WHERE dep_min IS NULL) AS missing_dep_min, count(*) FILTER (WHERE duration_min IS NULL) AS missing_duration, count(*) FILTER (WHERE rating IS NULL) AS missing_rating, CASE WHEN side = 'competitor' THEN count(*) FILTER (WHERE reviews IS NULL) END AS missing_reviews FROM sided GROUP BY side
