-- Departure context, rank cutoffs and the band rules over the price summary.
context AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY route_number, departure_date, departure_time
      ORDER BY srp_rank ASC NULLS LAST, source_row_id) AS rn
    FROM focal
  ) WHERE rn = 1
),
joined AS (
  SELECT s.*, c.source_row_id AS ctx_source_row_id, c.ctx_rank, c.total_listings AS ctx_total,
         c.load_factor
  FROM summary s LEFT JOIN context c
    ON s.route_number IS NOT DISTINCT FROM c.route_number
   AND s.departure_date IS NOT DISTINCT FROM c.departure_date
   AND substr(s.departure_time, 1, 5) IS NOT DISTINCT FROM c.time_key
),
cutoffs AS (
  SELECT route_number, departure_date,
         arg_min(ctx_total, (source_row_id, coalesce(ctx_source_row_id, 9223372036854775807))) AS cutoff_total
  FROM joined
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND ctx_total IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT j.*, coalesce(j.ctx_rank <= k.cutoff_total * 0.2::DOUBLE, false) AS is_top_rank
  FROM joined j LEFT JOIN cutoffs k
    ON j.route_number = k.route_number AND j.departure_date = k.departure_date
),
banded AS (
  SELECT *,
    pool_size > 0 AND peer_median IS NOT NULL AS comparable,
    15.0 + CASE WHEN load_factor > 0.8 THEN 10.0 ELSE 0.0 END + CASE WHEN is_top_rank THEN 5.0 ELSE 0.0 END AS up,
    15.0 + CASE WHEN load_factor < 0.3 THEN 10.0 ELSE 0.0 END AS lo
  FROM ranked
),
ruled AS (
  SELECT *,
    CASE WHEN price_diff_pct > up AND price_diff > 75 THEN 'TOO HIGH'
         WHEN price_diff_pct < -lo AND price_diff < -75 THEN 'TOO LOW' END AS dir,
    CASE WHEN price_diff_pct > up AND price_diff > 75 THEN price_diff_pct - up
         WHEN price_diff_pct < -lo AND price_diff < -75 THEN abs(price_diff_pct) - lo END AS excess
  FROM banded
),
flags AS (
  SELECT source_row_id, ctx_source_row_id, route_number, departure_date, srp_rank, departure_time,
         product_key, bus_type, price, rating, reviews, pool_size, peer_median, peer_mean, peer_min,
         peer_max, price_diff, price_diff_pct,
         CASE WHEN NOT comparable THEN 'NO COMPARABLES' WHEN dir IS NOT NULL THEN 'FLAGGED' ELSE 'OK' END AS flag,
         CASE WHEN comparable THEN dir END AS direction,
         CASE WHEN comparable THEN
           CASE WHEN excess > 30 THEN 'CRITICAL' WHEN excess > 15 THEN 'HIGH'
                WHEN excess > 5 THEN 'MEDIUM' WHEN excess IS NOT NULL THEN 'LOW' END END AS severity,
         CASE WHEN comparable THEN
           CASE WHEN pool_size >= 5 THEN 'HIGH' WHEN pool_size >= 3 THEN 'MEDIUM' ELSE 'LOW' END END AS confidence,
         CASE WHEN comparable THEN up END AS upper_threshold,
         CASE WHEN comparable THEN lo END AS lower_threshold,
         load_factor,
         CASE WHEN comparable AND isfinite(load_factor) THEN CAST(printf('%.3f', load_factor) AS DOUBLE)
              ELSE load_factor END AS load_factor_rounded,
         is_top_rank
  FROM ruled
)
