WITH
-- include: normalized_listings
,
-- include: feed_parsed
SELECT source_row_id AS row_id, 'scrape' AS source, operator, route_number, departure_date, departure_time, srp_rank_text, is_ac, is_seater, is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats, total_seats, extracted_at, ingested_at FROM listings UNION ALL SELECT line_id, 'feed', operator, route_number, departure_date, departure_time, srp_rank_text, is_ac, is_seater, is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats, total_seats, extracted_at::TIMESTAMPTZ, NULL::TIMESTAMPTZ FROM feed_accepted
