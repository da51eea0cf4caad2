WITH
-- include: normalized_listings
,
rows_ AS (SELECT * FROM nl WHERE operator IS NOT NULL AND route_number IS NOT NULL AND departure_date IS NOT NULL AND price > 0),
m AS (SELECT route_number, departure_date, product_key, median(price) AS mm FROM rows_ GROUP BY ALL),
r AS (SELECT rows_.operator, price / mm AS ratio FROM rows_ JOIN m USING (route_number, departure_date, product_key))
SELECT r.operator, o.segment, count(*) AS rows, median(ratio) AS median_ratio, avg(CASE WHEN ratio > 1 THEN 1.0 ELSE 0.0 END) AS share_above FROM r LEFT JOIN operators o ON o.operator = r.operator GROUP BY r.operator, o.segment
