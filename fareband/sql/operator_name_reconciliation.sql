WITH
-- include: normalized_listings
,
names AS (SELECT operator, count(*) AS rows FROM nl WHERE operator IS NOT NULL GROUP BY ALL),
known AS (SELECT operator_id, operator AS canonical_name, lower(trim(regexp_replace(operator, '[\s\pZ]+', ' ', 'g'))) AS form FROM operators)
SELECT n.operator, k.operator_id, k.canonical_name, coalesce(n.operator = k.canonical_name, false) AS exact, n.rows FROM names n LEFT JOIN known k ON k.form = lower(trim(regexp_replace(n.operator, '[\s\pZ]+', ' ', 'g')))
