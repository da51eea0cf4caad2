WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT source_row_id, reasons FROM (SELECT source_row_id, list_filter([CASE WHEN operator IS NULL OR trim(operator) = '' THEN 'operator_missing' END, CASE WHEN route_number IS NULL THEN 'route_missing' END, CASE WHEN departure_date IS NULL THEN 'date_missing' END, CASE WHEN dep_min IS NULL THEN 'time_unparsed' END, CASE WHEN dep_min >= 1440 THEN 'time_out_of_range' END, CASE WHEN srp_rank IS NULL THEN 'rank_unparsed' END, CASE WHEN ctx_rank > total_listings THEN 'rank_above_total' END, CASE WHEN price IS NULL THEN 'price_missing' END, CASE WHEN price <= 0 THEN 'price_not_positive' END, CASE WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range' END, CASE WHEN reviews IS NULL THEN 'reviews_missing' END, CASE WHEN duration_min IS NULL THEN 'duration_missing' END, CASE WHEN total_seats = 0 THEN 'seats_zero' END, CASE WHEN available_seats > total_seats THEN 'seats_over' END], lambda x: x IS NOT NULL) AS reasons FROM nl) WHERE list_has_any(reasons, ['route_missing', 'date_missing', 'time_unparsed', 'time_out_of_range', 'price_missing', 'price_not_positive'])
