WITH
-- include: feed_parsed
SELECT date_text AS departure_date, any_value(departure_date) AS parsed, strftime(any_value(departure_date), '%d %b %Y') AS display_date, count(*) AS lines FROM feed_parsed GROUP BY date_text
