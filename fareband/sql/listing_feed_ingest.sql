WITH
-- include: feed_parsed
SELECT * FROM feed_accepted
