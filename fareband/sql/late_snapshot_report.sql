WITH
-- include: normalized_listings
,
l AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, epoch_us(ingested_at) / 1e6 - epoch_us(extracted_at) / 1e6 AS lat FROM listings)
SELECT ingest_date, count(*) AS rows, count(*) FILTER (WHERE lat > 21600) AS late_rows, (count(*) FILTER (WHERE lat > 21600))::DOUBLE / count(*) * 100 AS late_pct, max(lat) AS max_lateness_s, quantile_cont(lat, 0.99) AS p99_lateness_s FROM l GROUP BY ALL
