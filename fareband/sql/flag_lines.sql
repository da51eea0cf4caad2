WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT CAST(row_number() OVER (ORDER BY abs(price_diff_pct) DESC, source_row_id, ctx_source_row_id NULLS FIRST) AS INTEGER) AS position, '- Route: ' || coalesce(CAST(route_number AS VARCHAR), 'None') || ' | Date: ' || coalesce(strftime(departure_date, '%d %b %Y'), 'None') || ' | Dep: ' || coalesce(departure_time, 'None') || ' | Product: ' || coalesce(product_key, 'None') || ' | Focal price: ₹' || printf('%.0f', price) || ' | Peer Median: ₹' || printf('%.0f', peer_median) || ' | Diff: ' || CASE WHEN isinf(price_diff_pct) THEN CASE WHEN price_diff_pct > 0 THEN 'inf' ELSE '-inf' END ELSE printf('%.1f', price_diff_pct) END || '% | Direction: ' || coalesce(direction, 'None') || ' | Load Factor: ' || CASE WHEN load_factor IS NULL THEN 'N/A' WHEN isinf(load_factor) THEN CASE WHEN load_factor > 0 THEN 'inf%' ELSE '-inf%' END ELSE printf('%.0f', load_factor * 100) || '%' END || ' | Top 20% Rank: ' || CASE WHEN is_top_rank THEN 'True' ELSE 'False' END || ' | Confidence: ' || coalesce(confidence, 'None') AS line FROM flags WHERE severity = 'CRITICAL' QUALIFY position <= 20
