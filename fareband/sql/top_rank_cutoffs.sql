WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT j.route_number, j.departure_date, any_value(k.cutoff_total)::INTEGER AS total_listings, any_value(k.cutoff_total * 0.2::DOUBLE) AS cutoff, count(*) AS rows, count(*) FILTER (WHERE j.ctx_rank <= k.cutoff_total * 0.2::DOUBLE) AS top_rows FROM joined j LEFT JOIN cutoffs k ON j.route_number = k.route_number AND j.departure_date = k.departure_date WHERE j.route_number IS NOT NULL AND j.departure_date IS NOT NULL GROUP BY ALL
