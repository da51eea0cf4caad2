WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT route_number, departure_date, departure_time, product_key, count(*) AS snapshots, count(*) FILTER (WHERE flag = 'FLAGGED') AS flagged, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical, max(pool_size) AS pool_size, arg_max(flag, (source_row_id, coalesce(ctx_source_row_id, -9223372036854775808))) AS latest_flag, CASE max(CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3 WHEN 'CRITICAL' THEN 4 END) WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS worst_severity FROM flags GROUP BY ALL
