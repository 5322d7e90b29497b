-- Descriptions cut to their first 5,000 characters.
SELECT mpn, left(description, 5000) AS description FROM staged_listings
