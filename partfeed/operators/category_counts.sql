-- Listable listings and distinct parts per three-tier category.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
),
s AS (SELECT DISTINCT PartNumber, ProductType AS ProType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
             Position, SubCategoryName, Fitment, Price_Primary, skuid, certification, Partslink, condition
      FROM catalogue WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel'),
g AS (SELECT s.PartNumber, coalesce((SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.ProType <> '' AND contains(c.category_path, s.ProType)), (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.SubCategoryName <> '' AND contains(c.category_path, s.SubCategoryName)), (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.CategoryName <> '' AND contains(c.category_path, s.CategoryName)), '888') AS google_product_category FROM s)
SELECT google_product_category, count(*) AS n_listings, count(DISTINCT PartNumber) AS n_parts
FROM g GROUP BY google_product_category
