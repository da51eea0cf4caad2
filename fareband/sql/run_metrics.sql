WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT (SELECT count(*) FROM nl WHERE operator = 'Orvanta Express') AS focal_rows, (SELECT count(*) FROM nl WHERE operator IS DISTINCT FROM 'Orvanta Express') AS competitor_rows, (SELECT count(*) FROM peers) AS qualified_competitors, (SELECT count(*) FROM pairs) AS pair_count, count(*) FILTER (WHERE flag <> 'NO COMPARABLES') AS with_comparables, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE flag <> 'NO COMPARABLES'))::DOUBLE / count(*) * 100 END AS coverage_pct, median(abs(price_diff_pct)) FILTER (WHERE flag <> 'NO COMPARABLES' AND isfinite(price_diff_pct)) AS median_abs_deviation_pct, count(*) FILTER (WHERE flag = 'FLAGGED') AS flagged, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical FROM flags
