-- Focal rows, qualified and deduplicated competitors, and the comparable pairs between them.
focal AS (SELECT * FROM nl WHERE operator = 'Orvanta Express'),
peers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY operator, route_number, departure_date, departure_time
      ORDER BY srp_rank ASC NULLS LAST, source_row_id) AS rn
    FROM nl WHERE operator IS DISTINCT FROM 'Orvanta Express' AND reviews >= 50
  ) WHERE rn = 1
),
pairs AS (
  SELECT f.source_row_id, p.source_row_id AS peer_source_row_id, f.route_number, f.departure_date,
         f.srp_rank, f.departure_time, f.product_key, f.bus_type, f.price, f.rating, f.reviews,
         p.operator AS peer_operator, p.bus_type AS peer_bus_type, p.srp_rank AS peer_srp_rank,
         p.departure_time AS peer_departure_time, p.duration_min AS peer_duration_min,
         p.rating AS peer_rating, p.reviews AS peer_reviews, p.price AS peer_price,
         CAST(abs(f.dep_min - p.dep_min) AS INTEGER) AS dep_delta,
         abs(f.duration_min - p.duration_min) AS duration_delta,
         round_even(abs(f.rating - p.rating) * 100, 0) / 100 AS rating_delta
  FROM focal f JOIN peers p
    ON f.route_number IS NOT DISTINCT FROM p.route_number
   AND f.departure_date IS NOT DISTINCT FROM p.departure_date
   AND f.product_key = p.product_key
  WHERE abs(f.dep_min - p.dep_min) <= 90
    AND abs(f.duration_min - p.duration_min) <= 45
    AND round_even(abs(f.rating - p.rating) * 100, 0) / 100 <= 0.5
),
pool_stats AS (
  SELECT route_number, departure_date, departure_time, product_key,
         count(*) AS pairs, count(peer_price) AS pool_size,
         round_even(median(peer_price) * 100, 0) / 100 AS peer_median,
         round_even(CAST(sum(CAST(peer_price AS DECIMAL(20,6))) AS DOUBLE) / count(peer_price) * 100, 0) / 100 AS peer_mean,
         min(peer_price) AS peer_min, max(peer_price) AS peer_max
  FROM pairs
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL
    AND departure_time IS NOT NULL AND product_key IS NOT NULL
  GROUP BY ALL
),
summary0 AS (
  SELECT f.source_row_id, f.route_number, f.departure_date, f.srp_rank, f.departure_time,
         f.product_key, f.bus_type, f.price, f.rating, f.reviews,
         CAST(coalesce(s.pool_size, 0) AS BIGINT) AS pool_size, s.peer_median, s.peer_mean,
         s.peer_min, s.peer_max,
         round_even((f.price - s.peer_median) * 100, 0) / 100 AS price_diff
  FROM focal f LEFT JOIN pool_stats s
    ON f.route_number = s.route_number AND f.departure_date = s.departure_date
   AND f.departure_time = s.departure_time AND f.product_key = s.product_key
),
summary AS (
  SELECT *,
    round_even(CASE WHEN peer_median = 0 AND price_diff > 0 THEN 'Infinity'::DOUBLE
                    WHEN peer_median = 0 AND price_diff < 0 THEN '-Infinity'::DOUBLE
                    WHEN peer_median = 0 THEN NULL
                    ELSE price_diff / peer_median END * 100 * 10, 0) / 10 AS price_diff_pct
  FROM summary0
)
