-- Category ids and paths of the category lines, cut at the first hyphen.
WITH cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
)
SELECT category_id, category_path FROM cats
