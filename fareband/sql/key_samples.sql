WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
, numbered AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY source_row_id) AS rn FROM sided)
SELECT side, column_name, CAST(rn AS INTEGER) AS position, source_row_id, value FROM numbered, LATERAL (VALUES ('departure_date', CAST(departure_date AS VARCHAR), 5, NULL), ('is_ac', is_ac_raw, 5, NULL), ('route_number', CAST(route_number AS VARCHAR), 5, NULL), ('departure_time', departure_time, 10, NULL), ('is_seater', is_seater_raw, 5, 'competitor'), ('is_sleeper', is_sleeper_raw, 5, 'competitor')) v(column_name, value, lim, only_side) WHERE rn <= lim AND (only_side IS NULL OR only_side = side)
