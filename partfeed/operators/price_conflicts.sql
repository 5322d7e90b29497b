-- Parts with two or more distinct (Price, availability) price rows.
SELECT PartNumber, count(DISTINCT (Price, availability)) AS n_variants, count(*) AS n_rows
FROM price_list WHERE PartNumber IS NOT NULL
GROUP BY PartNumber HAVING count(DISTINCT (Price, availability)) >= 2
