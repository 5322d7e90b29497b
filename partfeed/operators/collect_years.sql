-- Listing groups (all staged columns but year and sub-category) with their sorted distinct years.
SELECT CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine,
       coalesce(array_to_string(list_sort(list_distinct(list(Year))), ','), '') AS years
FROM staged_listings GROUP BY CategoryName, Partslink, Position, Make, Model, condition, gtin, description, ImageURL, availability, price, product_type, certification, brand, mpn, item_group_id, ProType, Engine
