WITH
-- include: normalized_listings
,
-- include: matched_pairs
SELECT * FROM pairs
