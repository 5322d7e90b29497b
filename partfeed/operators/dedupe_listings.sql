-- Staged listings with truncated descriptions and worded availability, de-duplicated.
SELECT DISTINCT Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType,
       left(description, 5000) AS description, ImageURL,
       CASE availability WHEN 'Y' THEN 'in stock' WHEN 'N' THEN 'out of stock' ELSE 'preorder' END AS availability,
       price, product_type, brand, mpn, item_group_id, certification, Engine
FROM staged_listings
