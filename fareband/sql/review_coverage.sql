WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT 50.0::DOUBLE AS min_reviews, count(*) AS competitor_rows, count(*) FILTER (WHERE reviews >= 50) AS qualified, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE reviews >= 50))::DOUBLE / count(*) * 100 END AS qualified_pct FROM sided WHERE side = 'competitor'
