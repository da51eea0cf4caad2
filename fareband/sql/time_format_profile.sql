WITH
-- include: normalized_listings
,
sided AS (SELECT *, CASE WHEN operator = 'Orvanta Express' THEN 'focal' ELSE 'competitor' END AS side FROM nl)
SELECT side, form, count(*) AS rows, count(dep_min) AS parsed, count(*) FILTER (WHERE strict_ok) AS parsed_strict FROM (SELECT side, dep_min, CASE WHEN departure_time IS NULL THEN 'null' WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'hh:mm:ss' WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}') THEN 'hh:mm' WHEN regexp_full_match(departure_time, '[0-9]:[0-9]{2}') THEN 'h:mm' WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})? (?i:am|pm)') THEN 'am_pm' ELSE 'other' END AS form, dep_min IS NOT NULL AND len(string_split(trim(departure_time), ':')) = 2 AS strict_ok FROM sided) GROUP BY ALL
