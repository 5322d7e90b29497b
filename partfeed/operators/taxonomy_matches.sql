-- Every category whose path contains each distinct part type; NULLs when none does.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
),
terms AS (SELECT DISTINCT ProType AS term FROM staged_listings WHERE ProType IS NOT NULL AND ProType <> '')
SELECT t.term, c.category_id, c.category_path FROM terms t LEFT JOIN cats c ON contains(c.category_path, t.term)
