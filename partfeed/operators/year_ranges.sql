-- Runs of consecutive valid years per listing group.
WITH y AS (
  SELECT DISTINCT CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine, CAST(trim(Year) AS BIGINT) AS yr
  FROM staged_listings WHERE regexp_matches(Year, '^ *[0-9]+ *$')
),
r AS (SELECT *, yr - row_number() OVER (PARTITION BY CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine ORDER BY yr) AS grp FROM y)
SELECT CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine,
       CASE WHEN min(yr) = max(yr) THEN min(yr)::VARCHAR ELSE min(yr)::VARCHAR || '-' || max(yr)::VARCHAR END AS year_range
FROM r GROUP BY CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine, grp
