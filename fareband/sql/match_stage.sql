WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, route_number, departure_date, departure_time, product_key, price, pool_size, peer_median, price_diff, price_diff_pct FROM summary
