WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
, stats_src AS (SELECT * FROM (VALUES (0,'total_listings'),(1,'with_comparables'),(2,'flagged'),(3,'flagged_too_high'),(4,'flagged_too_low'),(5,'flag_rate_pct')) m(i, metric)
CROSS JOIN (SELECT count(*)::DOUBLE AS t, count(*) FILTER (WHERE flag <> 'NO COMPARABLES')::DOUBLE AS w,
  count(*) FILTER (WHERE flag = 'FLAGGED')::DOUBLE AS f, count(*) FILTER (WHERE flag = 'FLAGGED' AND direction = 'TOO HIGH')::DOUBLE AS h,
  count(*) FILTER (WHERE flag = 'FLAGGED' AND direction = 'TOO LOW')::DOUBLE AS l FROM flags) s)
SELECT metric, CASE i WHEN 0 THEN t WHEN 1 THEN w WHEN 2 THEN f WHEN 3 THEN h WHEN 4 THEN l
  ELSE CASE WHEN w > 0 THEN round_even(f / w * 100 * 10, 0) / 10 END END AS value FROM stats_src
