WITH
-- include: feed_parsed
, per_line AS (SELECT feed_file, line_id, count(*) AS n, max(CASE WHEN reject_reason IS NULL THEN 1 ELSE 0 END) AS ok, min(extracted_at) AS lo, max(extracted_at) AS hi FROM feed_parsed GROUP BY ALL), seen AS (SELECT line_id, count(*) AS c FROM listing_feed GROUP BY ALL)
SELECT feed_file, sum(n)::BIGINT AS lines, count(*) AS distinct_lines, count(*) FILTER (WHERE s.c > 1) AS repeated_lines, count(*) FILTER (WHERE ok = 1) AS accepted, count(*) FILTER (WHERE ok = 0) AS rejected, min(lo) AS first_extracted, max(hi) AS last_extracted FROM per_line p LEFT JOIN seen s USING (line_id) GROUP BY feed_file
