WITH
-- include: normalized_listings
,
h AS (SELECT source_row_id, srp_rank, total_listings, price, lag(srp_rank) OVER w AS prev_rank, lag(total_listings) OVER w AS prev_total, lag(price) OVER w AS prev_price, row_number() OVER w AS n FROM nl WHERE operator = 'Orvanta Express' WINDOW w AS (PARTITION BY operator, route_number, departure_date, departure_time ORDER BY extracted_at, source_row_id))
SELECT source_row_id, prev_rank, srp_rank, srp_rank - prev_rank AS rank_change, price - prev_price AS price_change, total_listings = prev_total AS same_total FROM h WHERE n > 1
