WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, operator, route_number, departure_date, departure_time, srp_rank, product_key, dep_min, duration_min, rating, reviews, price, bus_type FROM peers
