-- The staged listings, exactly as stored.
SELECT Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType,
       description, ImageURL, availability, price, product_type, brand, mpn, item_group_id, certification, Engine
FROM staged_listings
