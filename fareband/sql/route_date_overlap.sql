WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT count(*) FILTER (WHERE f) AS focal_keys, count(*) FILTER (WHERE c) AS competitor_keys, count(*) FILTER (WHERE f AND c) AS shared_keys FROM (SELECT route_number, departure_date, bool_or(side = 'focal') AS f, bool_or(side = 'competitor') AS c FROM sided GROUP BY ALL)
