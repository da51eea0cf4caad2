WITH
-- include: feed_parsed
, s AS (SELECT operator, route_number, departure_date, departure_time, count(*) AS scrape_snapshots, arg_max(CASE WHEN isnan(price) THEN NULL ELSE price END, (extracted_at, source_row_id)) AS scrape_price, max(extracted_at) AS scrape_extracted_at FROM listings GROUP BY ALL),
f AS (SELECT operator, route_number, departure_date, departure_time, count(*) AS feed_snapshots, arg_max(price, (extracted_at, line_id)) AS feed_price, max(extracted_at) AS feed_extracted_at FROM feed_accepted GROUP BY ALL)
SELECT s.operator, s.route_number, s.departure_date, s.departure_time, scrape_snapshots, feed_snapshots, scrape_price, feed_price, feed_price - scrape_price AS price_gap, CASE WHEN scrape_price <> 0 THEN (feed_price - scrape_price) / scrape_price * 100 END AS price_gap_pct, scrape_extracted_at, feed_extracted_at FROM s JOIN f ON s.operator IS NOT DISTINCT FROM f.operator AND s.route_number IS NOT DISTINCT FROM f.route_number AND s.departure_date IS NOT DISTINCT FROM f.departure_date AND s.departure_time IS NOT DISTINCT FROM f.departure_time
