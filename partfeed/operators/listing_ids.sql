-- De-duplicated listings with the SHA-256 fingerprint of their 20 values as id.
SELECT sha256(concat_ws('|', CASE WHEN Partslink IS NULL THEN '-' ELSE length(Partslink)::VARCHAR || ':' || Partslink END, CASE WHEN Position IS NULL THEN '-' ELSE length(Position)::VARCHAR || ':' || Position END, CASE WHEN Year IS NULL THEN '-' ELSE length(Year)::VARCHAR || ':' || Year END, CASE WHEN Make IS NULL THEN '-' ELSE length(Make)::VARCHAR || ':' || Make END, CASE WHEN Model IS NULL THEN '-' ELSE length(Model)::VARCHAR || ':' || Model END, CASE WHEN condition IS NULL THEN '-' ELSE length(condition)::VARCHAR || ':' || condition END, CASE WHEN gtin IS NULL THEN '-' ELSE length(gtin)::VARCHAR || ':' || gtin END, CASE WHEN CategoryName IS NULL THEN '-' ELSE length(CategoryName)::VARCHAR || ':' || CategoryName END, CASE WHEN SubCategoryName IS NULL THEN '-' ELSE length(SubCategoryName)::VARCHAR || ':' || SubCategoryName END, CASE WHEN ProType IS NULL THEN '-' ELSE length(ProType)::VARCHAR || ':' || ProType END, CASE WHEN description IS NULL THEN '-' ELSE length(description)::VARCHAR || ':' || description END, CASE WHEN ImageURL IS NULL THEN '-' ELSE length(ImageURL)::VARCHAR || ':' || ImageURL END, CASE WHEN availability IS NULL THEN '-' ELSE length(availability)::VARCHAR || ':' || availability END, CASE WHEN price IS NULL THEN '-' ELSE length(price)::VARCHAR || ':' || price END, CASE WHEN product_type IS NULL THEN '-' ELSE length(product_type)::VARCHAR || ':' || product_type END, CASE WHEN brand IS NULL THEN '-' ELSE length(brand)::VARCHAR || ':' || brand END, CASE WHEN mpn IS NULL THEN '-' ELSE length(mpn)::VARCHAR || ':' || mpn END, CASE WHEN item_group_id IS NULL THEN '-' ELSE length(item_group_id)::VARCHAR || ':' || item_group_id END, CASE WHEN certification IS NULL THEN '-' ELSE length(certification)::VARCHAR || ':' || certification END, CASE WHEN Engine IS NULL THEN '-' ELSE length(Engine)::VARCHAR || ':' || Engine END)) AS id, * FROM (SELECT DISTINCT Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType,
       left(description, 5000) AS description, ImageURL,
       CASE availability WHEN 'Y' THEN 'in stock' WHEN 'N' THEN 'out of stock' ELSE 'preorder' END AS availability,
       price, product_type, brand, mpn, item_group_id, certification, Engine
FROM staged_listings)
