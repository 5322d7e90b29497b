-- Three-tier category of every staged listing: part type, sub-category, category, then '888'.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
)
SELECT s.mpn, s.ProType, s.SubCategoryName, s.CategoryName,
       coalesce((SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.ProType <> '' AND contains(c.category_path, s.ProType)),
                (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.SubCategoryName <> '' AND contains(c.category_path, s.SubCategoryName)),
                (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id)
         FROM cats c WHERE s.CategoryName <> '' AND contains(c.category_path, s.CategoryName)), '888') AS google_product_category
FROM staged_listings s
