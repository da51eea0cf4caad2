WITH
-- include: normalized_listings
,
g AS (SELECT min(source_row_id) AS kept_row_id, count(*) AS copies, extracted_at, route_number, operator FROM listings GROUP BY operator, route_number, departure_date, departure_time, srp_rank_text, is_ac, is_seater, is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats, total_seats, extracted_at, ingested_at)
SELECT * FROM g WHERE copies > 1
