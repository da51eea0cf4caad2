WITH
-- include: normalized_listings
,
g AS (SELECT operator, route_number, departure_date, departure_time, arg_max(source_row_id, (extracted_at, source_row_id)) AS sid, count(*) AS snapshots FROM listings GROUP BY ALL)
SELECT g.operator, g.route_number, g.departure_date, g.departure_time, l.source_row_id, l.extracted_at, l.ingested_at, l.price, l.available_seats, l.total_seats, l.srp_rank_text, g.snapshots FROM g JOIN listings l ON l.source_row_id = g.sid
