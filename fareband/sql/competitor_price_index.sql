WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT route_number, departure_date, product_key, count(*) FILTER (WHERE f) AS focal_rows, count(*) FILTER (WHERE NOT f) AS competitor_listings, median(price) FILTER (WHERE f) AS focal_median, median(price) FILTER (WHERE NOT f) AS competitor_median, CASE WHEN median(price) FILTER (WHERE NOT f) <> 0 THEN median(price) FILTER (WHERE f) / median(price) FILTER (WHERE NOT f) * 100 END AS price_index FROM (SELECT route_number, departure_date, product_key, price, true AS f FROM focal UNION ALL SELECT route_number, departure_date, product_key, price, false FROM peers) WHERE route_number IS NOT NULL AND departure_date IS NOT NULL GROUP BY ALL
