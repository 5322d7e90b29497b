-- Barcodes padded to 8 or 12 digits, and their six-character prefix.
SELECT ItemLevelGTIN, g AS gtin, left(g, 6) AS gtin_prefix
FROM (SELECT ItemLevelGTIN,
             CASE WHEN NOT regexp_matches(ItemLevelGTIN, '^[0-9]+$') THEN NULL
                  WHEN length(ItemLevelGTIN) < 8 THEN lpad(ItemLevelGTIN, 8, '0')
                  WHEN length(ItemLevelGTIN) BETWEEN 9 AND 11 THEN lpad(ItemLevelGTIN, 12, '0')
                  ELSE ItemLevelGTIN END AS g
      FROM (SELECT DISTINCT ItemLevelGTIN FROM catalogue))
