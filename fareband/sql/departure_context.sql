WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, route_number, departure_date, departure_time, time_key, srp_rank, ctx_rank, total_listings, available_seats, total_seats, load_factor FROM context
