-- Feed lines typed by the ingest rules; reject_reason is NULL for accepted lines.
feed_typed AS (
  SELECT line_id, feed_file, operator, departure_time, srp_rank_text, is_ac, is_seater, is_sleeper, bus_type,
    route_number AS route_text, departure_date AS date_text,
    CASE WHEN regexp_full_match(trim(route_number), '[+-]?[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(trim(route_number), '\.0$', '') AS BIGINT) END AS route_number,
    coalesce(
      CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
           THEN TRY_CAST(substr(departure_date, 1, 10) AS DATE) END,
      CASE WHEN regexp_full_match(departure_date, '[0-9]+') AND TRY_CAST(departure_date AS BIGINT) <= 2958465
           THEN DATE '1899-12-30' + TRY_CAST(departure_date AS INTEGER) END) AS departure_date,
    CASE WHEN regexp_full_match(replace(trim(price), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(price), ',', '')) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(replace(trim(rating), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(rating), ',', '')) AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(replace(trim(reviews), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(reviews), ',', '')) AS DOUBLE) END AS reviews,
    CASE WHEN regexp_full_match(replace(trim(duration_min), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(duration_min), ',', '')) AS DOUBLE) END AS duration_min,
    CASE WHEN regexp_full_match(replace(trim(available_seats), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(available_seats), ',', '')) AS DOUBLE) END AS available_seats,
    CASE WHEN regexp_full_match(replace(trim(total_seats), ',', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(replace(trim(total_seats), ',', '')) AS DOUBLE) END AS total_seats,
    CASE WHEN regexp_full_match(extracted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(extracted_at, '%Y-%m-%d %H:%M:%S') END AS extracted_at
  FROM listing_feed
),
feed_parsed AS (
  SELECT *, CASE WHEN route_text IS NULL THEN 'route_missing' WHEN route_number IS NULL THEN 'route_unparsed'
                 WHEN date_text IS NULL THEN 'date_missing' WHEN departure_date IS NULL THEN 'date_unparsed' END AS reject_reason
  FROM feed_typed
),
feed_lines AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY feed_file) AS rn FROM feed_parsed) WHERE rn = 1
),
feed_accepted AS (
  SELECT line_id, feed_file, operator, route_number, departure_date, departure_time, srp_rank_text, is_ac, is_seater,
         is_sleeper, bus_type, price, rating, reviews, duration_min, available_seats, total_seats, extracted_at
  FROM feed_lines WHERE reject_reason IS NULL
)
