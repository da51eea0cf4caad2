WITH
-- include: feed_parsed
SELECT side, column_name, target_type, lines, present, convertible FROM (SELECT CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side, count(*) AS lines, count(route_text) AS rp, count(route_number) AS rc, count(date_text) AS dp, count(departure_date) AS dc FROM feed_typed GROUP BY ALL) s, LATERAL (VALUES ('route_number', 'long', rp, rc), ('departure_date', 'date', dp, dc)) v(column_name, target_type, present, convertible)
