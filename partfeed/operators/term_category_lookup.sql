-- Lowest-numbered category whose path contains each distinct term of the three term columns.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
),
terms AS (
  SELECT DISTINCT term FROM (SELECT ProType AS term FROM staged_listings UNION ALL
                             SELECT SubCategoryName FROM staged_listings UNION ALL
                             SELECT CategoryName FROM staged_listings)
  WHERE term IS NOT NULL AND term <> '')
SELECT t.term, first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id) AS category_id
FROM terms t LEFT JOIN cats c ON contains(c.category_path, t.term) GROUP BY t.term
