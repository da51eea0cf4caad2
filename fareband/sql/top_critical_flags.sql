WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT * EXCLUDE (rn) FROM (SELECT CAST(row_number() OVER (ORDER BY abs(price_diff_pct) DESC, source_row_id, ctx_source_row_id NULLS FIRST) AS INTEGER) AS position, source_row_id, ctx_source_row_id, route_number, departure_date, strftime(departure_date, '%d %b %Y') AS display_date, departure_time, product_key, price, peer_median, price_diff_pct, direction, load_factor, is_top_rank, confidence, pool_size, peer_min, peer_max, count(*) OVER () AS total_critical, 0 AS rn FROM flags WHERE severity = 'CRITICAL') WHERE position <= 20
