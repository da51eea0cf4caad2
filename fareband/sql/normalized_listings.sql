-- Normalised listings: parsed rank, departure minutes, feature flags, product key, load factor.
normalized_listings AS (
  SELECT
    source_row_id, operator, route_number, departure_date, departure_time, bus_type,
    srp_rank_text, extracted_at, ingested_at, is_ac AS is_ac_raw, is_seater AS is_seater_raw, is_sleeper AS is_sleeper_raw,
    TRY_CAST(NULLIF(regexp_extract(srp_rank_text, '([0-9]+)/', 1), '') AS INTEGER) AS srp_rank,
    CASE WHEN regexp_matches(srp_rank_text, '[0-9]+/[0-9]+')
         THEN TRY_CAST(regexp_extract(srp_rank_text, '([0-9]+)/([0-9]+)', 2) AS INTEGER) END AS total_listings,
    CASE WHEN regexp_matches(srp_rank_text, '[0-9]+/[0-9]+')
         THEN TRY_CAST(regexp_extract(srp_rank_text, '([0-9]+)/([0-9]+)', 1) AS INTEGER) END AS ctx_rank,
    CASE WHEN regexp_full_match(string_split(trim(departure_time, E' \t\n\r'), ':')[1], '\s*[+-]?[0-9]+\s*')
          AND regexp_full_match(string_split(trim(departure_time, E' \t\n\r'), ':')[2], '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(TRY_CAST(trim(string_split(trim(departure_time, E' \t\n\r'), ':')[1]) AS BIGINT) * 60
                     + TRY_CAST(trim(string_split(trim(departure_time, E' \t\n\r'), ':')[2]) AS BIGINT) AS INTEGER)
    END AS dep_min,
    coalesce(CASE WHEN regexp_full_match(trim(is_ac), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(is_ac) AS DOUBLE) = 1 END, false) AS ac,
    coalesce(CASE WHEN regexp_full_match(trim(is_seater), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(is_seater) AS DOUBLE) = 1 END, false) AS seater,
    coalesce(CASE WHEN regexp_full_match(trim(is_sleeper), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(is_sleeper) AS DOUBLE) = 1 END, false) AS sleeper,
    substr(departure_time, 1, 5) AS time_key,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
    CASE WHEN isnan(reviews) THEN NULL ELSE reviews END AS reviews,
    CASE WHEN isnan(duration_min) THEN NULL ELSE duration_min END AS duration_min,
    CASE WHEN isnan(available_seats) THEN NULL ELSE available_seats END AS available_seats,
    CASE WHEN isnan(total_seats) THEN NULL ELSE total_seats END AS total_seats
  FROM listings
),
nl AS (
  SELECT *,
    CASE WHEN seater AND sleeper THEN 'Mixed' WHEN sleeper THEN 'Sleeper'
         WHEN seater THEN 'Seater' ELSE 'Unknown' END AS type_category,
    CASE WHEN ac THEN 'AC' ELSE 'NonAC' END || '_' ||
    CASE WHEN seater AND sleeper THEN 'Mixed' WHEN sleeper THEN 'Sleeper'
         WHEN seater THEN 'Seater' ELSE 'Unknown' END AS product_key,
    CASE WHEN total_seats = 0 AND total_seats - available_seats > 0 THEN 'Infinity'::DOUBLE
         WHEN total_seats = 0 AND total_seats - available_seats < 0 THEN '-Infinity'::DOUBLE
         WHEN total_seats = 0 THEN NULL
         ELSE (total_seats - available_seats) / total_seats END AS load_factor
  FROM normalized_listings
)
