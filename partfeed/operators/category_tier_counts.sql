-- Rows per deciding category tier over the cleaned, de-duplicated staged listings.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
),
s AS (SELECT DISTINCT Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType,
       left(description, 5000) AS description, ImageURL,
       CASE availability WHEN 'Y' THEN 'in stock' WHEN 'N' THEN 'out of stock' ELSE 'preorder' END AS availability,
       price, product_type, brand, mpn, item_group_id, certification, Engine
FROM staged_listings),
t AS (SELECT CASE WHEN (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.ProType <> '' AND contains(c.category_path, s.ProType)) IS NOT NULL THEN 'ProType'
                  WHEN (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.SubCategoryName <> '' AND contains(c.category_path, s.SubCategoryName)) IS NOT NULL THEN 'SubCategoryName'
                  WHEN (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.CategoryName <> '' AND contains(c.category_path, s.CategoryName)) IS NOT NULL THEN 'CategoryName' ELSE 'default' END AS tier FROM s)
SELECT tiers.tier, count(t.tier) AS n_rows
FROM (VALUES ('ProType'), ('SubCategoryName'), ('CategoryName'), ('default')) tiers(tier)
LEFT JOIN t ON t.tier = tiers.tier GROUP BY tiers.tier
