WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
, wide AS (SELECT f.source_row_id, abs(f.dep_min - p.dep_min) AS dd, round_even(abs(f.rating - p.rating) * 100, 0) / 100 AS rd FROM focal f JOIN peers p ON f.route_number IS NOT DISTINCT FROM p.route_number AND f.departure_date IS NOT DISTINCT FROM p.departure_date AND f.product_key = p.product_key WHERE abs(f.duration_min - p.duration_min) <= 45),
grid AS (SELECT * FROM (VALUES (30), (60), (90), (120)) a(dep_window), (VALUES (0.3::DOUBLE), (0.5::DOUBLE), (1.0::DOUBLE)) b(rating_window))
SELECT CAST(g.dep_window AS INTEGER) AS dep_window, g.rating_window, count(w.source_row_id) AS pairs, count(DISTINCT w.source_row_id) AS focal_with_pool, CASE WHEN (SELECT count(*) FROM focal) > 0 THEN count(DISTINCT w.source_row_id)::DOUBLE / (SELECT count(*) FROM focal) * 100 END AS coverage_pct FROM grid g LEFT JOIN wide w ON w.dd <= g.dep_window AND w.rd <= g.rating_window GROUP BY g.dep_window, g.rating_window
