WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT side, position, departure_date, first_row FROM (SELECT side, departure_date, first_row, CAST(row_number() OVER (PARTITION BY side ORDER BY first_row) AS INTEGER) AS position FROM (SELECT side, departure_date, min(source_row_id) AS first_row FROM sided GROUP BY ALL)) WHERE position <= 5
