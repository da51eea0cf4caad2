WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT s.side, count(n.side) AS rows FROM (VALUES ('focal'), ('competitor')) s(side) LEFT JOIN sided n ON n.side = s.side GROUP BY s.side
