WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT side, position, route_number FROM (SELECT side, route_number, CAST(row_number() OVER (PARTITION BY side ORDER BY route_number) AS INTEGER) AS position FROM (SELECT DISTINCT side, route_number FROM sided WHERE route_number IS NOT NULL)) WHERE position <= 10
