WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT source_row_id, ctx_source_row_id, pool_size, price_diff_pct, flag, direction, severity, confidence, load_factor_rounded, is_top_rank FROM flags
