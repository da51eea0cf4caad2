WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT r.*, coalesce(p.n, 0) AS peer_rows, r.focal_rows * coalesce(p.n, 0) AS candidate_pairs, CASE WHEN sum(r.focal_rows * coalesce(p.n, 0)) OVER () > 0 THEN (r.focal_rows * coalesce(p.n, 0))::DOUBLE / sum(r.focal_rows * coalesce(p.n, 0)) OVER () END AS share_of_pairs FROM (SELECT route_number, departure_date, product_key, count(*) AS rows, count(*) FILTER (WHERE operator = 'Orvanta Express') AS focal_rows FROM nl GROUP BY ALL) r LEFT JOIN (SELECT route_number, departure_date, product_key, count(*) AS n FROM peers GROUP BY ALL) p ON r.route_number IS NOT DISTINCT FROM p.route_number AND r.departure_date IS NOT DISTINCT FROM p.departure_date AND r.product_key = p.product_key
