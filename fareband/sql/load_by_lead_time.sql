WITH
-- include: normalized_listings
,
r AS (SELECT CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side, CAST(departure_date - CAST(timezone('UTC', extracted_at) AS DATE) AS INTEGER) AS days_before, CASE WHEN isfinite(load_factor) THEN load_factor END AS lf FROM nl)
SELECT side, days_before, count(*) AS rows, count(lf) AS with_load, avg(lf) AS mean_load, median(lf) AS median_load FROM r WHERE days_before IS NOT NULL GROUP BY ALL
