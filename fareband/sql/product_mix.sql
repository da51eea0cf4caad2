WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT side, product_key, rows, position FROM (SELECT side, product_key, rows, CAST(row_number() OVER (PARTITION BY side ORDER BY rows DESC, product_key) AS INTEGER) AS position FROM (SELECT side, product_key, count(*) AS rows FROM sided GROUP BY side, product_key)) WHERE side = 'focal' OR position <= 10
