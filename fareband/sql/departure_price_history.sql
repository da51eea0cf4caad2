WITH
-- include: normalized_listings
,
h AS (SELECT source_row_id, CAST(row_number() OVER w AS INTEGER) AS snapshot_no, CAST(departure_date - CAST(timezone('UTC', extracted_at) AS DATE) AS INTEGER) AS days_before, price, lag(price) OVER w AS prev_price, row_number() OVER w = count(*) OVER (PARTITION BY operator, route_number, departure_date, departure_time) AS is_last FROM nl WINDOW w AS (PARTITION BY operator, route_number, departure_date, departure_time ORDER BY extracted_at, source_row_id))
SELECT source_row_id, snapshot_no, days_before, price, prev_price, price - prev_price AS price_change, CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS price_change_pct, is_last FROM h
