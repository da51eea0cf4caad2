WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
, shared AS (SELECT route_number, departure_date, product_key, min(source_row_id) FILTER (WHERE side = 'focal') AS first_focal FROM sided GROUP BY ALL HAVING bool_or(side = 'focal') AND bool_or(side = 'competitor'))
SELECT CAST(row_number() OVER (ORDER BY first_focal) AS INTEGER) AS position, route_number, departure_date, product_key, (SELECT count(*) FROM shared) AS shared_total FROM shared ORDER BY first_focal LIMIT 10
