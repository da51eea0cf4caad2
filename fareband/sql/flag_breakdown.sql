WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT direction, severity, count(*) AS count FROM flags WHERE flag = 'FLAGGED' GROUP BY ALL
