WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT v.operator, v.rows, coalesce(p.n, 0) AS pair_rows FROM (SELECT operator, count(*) AS rows FROM nl WHERE lower(trim(regexp_replace(operator, '[\s\pZ]+', ' ', 'g'))) = 'orvanta express' AND operator <> 'Orvanta Express' GROUP BY ALL) v LEFT JOIN (SELECT peer_operator, count(*) AS n FROM pairs GROUP BY ALL) p ON p.peer_operator = v.operator
