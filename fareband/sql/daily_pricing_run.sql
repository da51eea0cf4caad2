WITH
-- include: feed_parsed
,
-- The run's input: scraped listings plus accepted feed lines, the line id standing in for the row id.
listings AS (
  SELECT source_row_id, operator, route_number, departure_date, departure_time, srp_rank_text, is_ac,
         is_seater, is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats,
         total_seats, extracted_at, ingested_at
  FROM listings
  UNION ALL
  SELECT line_id, operator, route_number, departure_date, departure_time, srp_rank_text, is_ac,
         is_seater, is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats,
         total_seats, extracted_at::TIMESTAMPTZ, NULL::TIMESTAMPTZ
  FROM feed_accepted
),
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, ctx_source_row_id, route_number, departure_date, product_key, price, pool_size,
       peer_median, price_diff_pct, flag, direction, severity, confidence
FROM flags
