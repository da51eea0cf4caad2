WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT *, CAST(dense_rank() OVER (ORDER BY critical DESC, flagged DESC) AS INTEGER) AS hotspot_rank FROM (SELECT route_number, count(*) AS focal_rows, count(*) FILTER (WHERE flag <> 'NO COMPARABLES') AS with_comparables, count(*) FILTER (WHERE flag = 'FLAGGED') AS flagged, count(*) FILTER (WHERE flag = 'FLAGGED' AND direction = 'TOO HIGH') AS too_high, count(*) FILTER (WHERE flag = 'FLAGGED' AND direction = 'TOO LOW') AS too_low, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical, median(price_diff_pct) FILTER (WHERE flag <> 'NO COMPARABLES' AND isfinite(price_diff_pct)) AS median_deviation_pct FROM flags GROUP BY route_number)
