-- Each distinct stock flag, its wording, and how many staged rows carry it.
SELECT availability,
       CASE availability WHEN 'Y' THEN 'in stock' WHEN 'N' THEN 'out of stock' ELSE 'preorder' END AS availability_text,
       count(*) AS n_rows
FROM staged_listings GROUP BY availability
