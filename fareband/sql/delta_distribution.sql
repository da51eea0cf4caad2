WITH
-- include: normalized_listings
,
f AS (SELECT * FROM nl WHERE operator = 'Orvanta Express'), c AS (SELECT * FROM nl WHERE operator IS DISTINCT FROM 'Orvanta Express' AND reviews >= 50),
t1 AS (SELECT abs(f.dep_min - c.dep_min)::DOUBLE AS dep_delta, abs(f.duration_min - c.duration_min) AS duration_delta, abs(f.rating - c.rating) AS rating_delta FROM f JOIN c ON f.route_number IS NOT DISTINCT FROM c.route_number AND f.departure_date IS NOT DISTINCT FROM c.departure_date AND f.product_key = c.product_key),
long AS (UNPIVOT t1 ON dep_delta, duration_delta, rating_delta INTO NAME delta VALUE v)
SELECT d.delta, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (VALUES ('dep_delta'), ('duration_delta'), ('rating_delta')) d(delta) LEFT JOIN long USING (delta) GROUP BY d.delta
