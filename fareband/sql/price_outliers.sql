WITH
-- include: normalized_listings
,
r AS (SELECT * FROM nl WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND price IS NOT NULL),
m AS (SELECT route_number, departure_date, product_key, median(price) AS group_median FROM r GROUP BY ALL)
SELECT source_row_id, operator, route_number, departure_date, product_key, price, group_median, CASE WHEN group_median <> 0 THEN price / group_median END AS ratio FROM r JOIN m USING (route_number, departure_date, product_key) WHERE price > 3 * group_median OR price < group_median / 3
