-- Static and vehicle titles of staged listings whose first four characters form an integer.
WITH t AS (
  SELECT mpn, 'static' AS variant,
         brand || ' ' || CASE WHEN coalesce(Position, '') IN ('', 'null', 'N/A') THEN '' ELSE Position || ' ' END || ProType || ' Partslink Number ' || Partslink AS title
  FROM staged_listings
  UNION ALL
  SELECT mpn, 'vehicle',
         Year || ' ' || Make || ' ' || Model || ' ' || CASE WHEN coalesce(Position, '') IN ('', 'null', 'N/A') THEN '' ELSE Position || ' ' END || ProType || CASE WHEN NOT coalesce(certification, '') IN ('', 'null') THEN ' (' || certification || ')' WHEN brand = 'Goodmark' THEN ' (Goodmark)' ELSE '' END
  FROM staged_listings
)
SELECT mpn, variant, title FROM t WHERE regexp_matches(left(title, 4), '^[+-]?[0-9]+$')
