WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, ctx_source_row_id, direction, severity, CASE WHEN direction = 'TOO HIGH' THEN 'REDUCE' ELSE 'INCREASE' END AS action, edge AS band_edge, CASE WHEN direction = 'TOO HIGH' THEN price - edge ELSE edge - price END AS change_min, CASE WHEN direction = 'TOO HIGH' THEN price - peer_median ELSE peer_median - price END AS change_max, peer_min = peer_max AS thin_pool, row_number() OVER (ORDER BY abs(price_diff_pct) DESC, source_row_id, ctx_source_row_id NULLS FIRST) AS priority FROM (SELECT *, CASE WHEN direction = 'TOO HIGH' THEN greatest(peer_median * (1 + upper_threshold / 100), peer_median + 75) ELSE least(peer_median * (1 - lower_threshold / 100), peer_median - 75) END AS edge FROM flags WHERE flag = 'FLAGGED')
