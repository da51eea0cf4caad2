WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
, checks AS (SELECT count(*) AS rows, count(*) FILTER (WHERE operator IS NULL OR trim(operator) = '') AS operator_missing, count(*) FILTER (WHERE route_number IS NULL) AS route_missing, count(*) FILTER (WHERE departure_date IS NULL) AS date_missing, count(*) FILTER (WHERE dep_min IS NULL) AS time_unparsed, count(*) FILTER (WHERE dep_min >= 1440) AS time_out_of_range, count(*) FILTER (WHERE srp_rank IS NULL) AS rank_unparsed, count(*) FILTER (WHERE ctx_rank > total_listings) AS rank_above_total, count(*) FILTER (WHERE price IS NULL) AS price_missing, count(*) FILTER (WHERE price <= 0) AS price_not_positive, count(*) FILTER (WHERE rating < 1 OR rating > 5) AS rating_out_of_range, count(*) FILTER (WHERE reviews IS NULL) AS reviews_missing, count(*) FILTER (WHERE duration_min IS NULL) AS duration_missing, count(*) FILTER (WHERE total_seats = 0) AS seats_zero, count(*) FILTER (WHERE available_seats > total_seats) AS seats_over FROM nl)
SELECT check_name, failing, rows, failing::DOUBLE / rows * 100 AS failing_pct FROM (UNPIVOT (SELECT * FROM checks) ON COLUMNS(* EXCLUDE (rows)) INTO NAME check_name VALUE failing)
