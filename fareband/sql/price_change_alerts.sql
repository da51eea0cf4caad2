WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT * FROM (SELECT source_row_id, route_number, departure_date, departure_time, extracted_at, lag(price) OVER w AS prev_price, price, CASE WHEN lag(price) OVER w <> 0 THEN (price - lag(price) OVER w) / lag(price) OVER w * 100 END AS price_change_pct FROM focal WINDOW w AS (PARTITION BY operator, route_number, departure_date, departure_time ORDER BY extracted_at, source_row_id)) WHERE abs(price_change_pct) > 20
