WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT source_row_id, operator, route_number, departure_date, departure_time, bus_type, srp_rank, total_listings, ctx_rank, dep_min, ac AS is_ac, seater AS is_seater, sleeper AS is_sleeper, type_category, product_key, time_key, price, rating, reviews, duration_min, available_seats, total_seats, load_factor FROM nl
