WITH
-- include: normalized_listings
,
j AS (SELECT nl.*, o.segment FROM nl LEFT JOIN operators o ON o.operator = nl.operator)
SELECT segment, product_key, count(*) AS rows, count(DISTINCT operator) AS operators_seen, median(price) AS median_price, median(rating) AS median_rating FROM j GROUP BY ALL
