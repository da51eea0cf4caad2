WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT route_number, departure_date, departure_time, product_key, count(*) AS pairs, count(DISTINCT peer_source_row_id) AS peer_listings, coalesce(list_sort(list_distinct(list(peer_operator) FILTER (WHERE peer_operator IS NOT NULL))), []::VARCHAR[]) AS peer_operators, count(DISTINCT peer_source_row_id) FILTER (WHERE peer_operator IS NULL) AS null_operator_peers, max(peer_price) - min(peer_price) AS price_spread FROM pairs WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND departure_time IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL
