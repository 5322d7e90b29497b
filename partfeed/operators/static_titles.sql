-- Brand titles per distinct (brand, position, part type, interchange number).
SELECT brand, Position, ProType, Partslink,
       brand || ' ' || CASE WHEN coalesce(Position, '') IN ('', 'null', 'N/A') THEN '' ELSE Position || ' ' END || ProType || ' Partslink Number ' || Partslink AS static_title
FROM (SELECT DISTINCT brand, Position, ProType, Partslink FROM staged_listings)
