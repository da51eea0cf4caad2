WITH
-- include: normalized_listings
,
-- include: matched_pairs
,
-- include: flagged_rows
SELECT p.peer_operator, o.segment, p.pairs, p.pools, p.pairs::DOUBLE / sum(p.pairs) OVER () * 100 AS share_pct, CAST(dense_rank() OVER (ORDER BY p.pairs DESC) AS INTEGER) AS rank FROM (SELECT peer_operator, count(*) AS pairs, count(DISTINCT (route_number, departure_date, departure_time, product_key)) AS pools FROM pairs GROUP BY ALL) p LEFT JOIN operators o ON o.operator = p.peer_operator
