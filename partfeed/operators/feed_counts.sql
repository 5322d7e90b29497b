-- Staged rows, and distinct part numbers counting NULL as one value.
SELECT count(*) AS n_rows,
       count(DISTINCT mpn) + CASE WHEN count(mpn) < count(*) THEN 1 ELSE 0 END AS n_parts
FROM staged_listings
