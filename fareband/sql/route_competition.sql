WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT c.route_number, c.departure_date, c.product_key, c.competitor_operators, c.competitor_listings, EXISTS (SELECT 1 FROM focal f WHERE f.route_number IS NOT DISTINCT FROM c.route_number AND f.departure_date IS NOT DISTINCT FROM c.departure_date AND f.product_key = c.product_key) AS has_focal FROM (SELECT route_number, departure_date, product_key, count(DISTINCT operator) + max(CASE WHEN operator IS NULL THEN 1 ELSE 0 END) AS competitor_operators, count(*) AS competitor_listings FROM peers GROUP BY ALL) c
