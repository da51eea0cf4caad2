WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT f.source_row_id, f.ctx_source_row_id, f.route_number, f.departure_date, f.departure_time, f.product_key, f.pool_size, o.peer_operators, f.peer_min, f.peer_max, CASE WHEN coalesce(f.peer_min = f.peer_max, false) AND coalesce(o.peer_operators = 1, false) THEN 'both' WHEN coalesce(f.peer_min = f.peer_max, false) THEN 'single_price' ELSE 'single_operator' END AS reason FROM flags f LEFT JOIN (SELECT route_number, departure_date, departure_time, product_key, count(DISTINCT peer_operator) + max(CASE WHEN peer_operator IS NULL THEN 1 ELSE 0 END) AS peer_operators FROM pairs GROUP BY ALL) o ON f.route_number = o.route_number AND f.departure_date = o.departure_date AND f.departure_time = o.departure_time AND f.product_key = o.product_key WHERE f.severity = 'CRITICAL' AND (coalesce(f.peer_min = f.peer_max, false) OR coalesce(o.peer_operators = 1, false))
