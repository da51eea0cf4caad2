WITH
-- include: normalized_listings
,
f AS (SELECT * FROM nl WHERE operator = 'Orvanta Express'), c AS (SELECT * FROM nl WHERE operator IS DISTINCT FROM 'Orvanta Express' AND reviews >= 50),
t1 AS (SELECT abs(f.dep_min - c.dep_min) AS dd, abs(f.duration_min - c.duration_min) AS du, abs(f.rating - c.rating) AS dr FROM f JOIN c ON f.route_number IS NOT DISTINCT FROM c.route_number AND f.departure_date IS NOT DISTINCT FROM c.departure_date AND f.product_key = c.product_key),
counts AS (SELECT count(*) AS a, count(*) FILTER (WHERE dd <= 90) AS b, count(*) FILTER (WHERE dd <= 90 AND du <= 45) AS d, count(*) FILTER (WHERE dd <= 90 AND du <= 45 AND dr <= 0.3) AS e FROM t1)
SELECT step, stage, pairs FROM counts, LATERAL (VALUES (1, 'tier1', a), (2, 'time', b), (3, 'duration', d), (4, 'rating', e)) v(step, stage, pairs)
