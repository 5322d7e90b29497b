-- Year-make-model titles of staged listings, and the part number placed by condition.
WITH v AS (
  SELECT mpn, condition,
         Year || ' ' || Make || ' ' || Model || ' ' || CASE WHEN coalesce(Position, '') IN ('', 'null', 'N/A') THEN '' ELSE Position || ' ' END || ProType || CASE WHEN NOT coalesce(certification, '') IN ('', 'null') THEN ' (' || certification || ')' WHEN brand = 'Goodmark' THEN ' (Goodmark)' ELSE '' END AS vehicle_title
  FROM staged_listings)
SELECT mpn, condition, vehicle_title,
       CASE WHEN condition = 'refurbished' THEN mpn || ' | ' || vehicle_title ELSE vehicle_title || ' - ' || mpn END AS part_title
FROM v
