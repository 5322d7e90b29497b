-- Dash, space, slug and lower-case styles of each distinct key attribute value.
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'CategoryName' AS column_name, CategoryName AS value FROM catalogue UNION ALL
    SELECT 'SubCategoryName', SubCategoryName FROM catalogue UNION ALL
    SELECT 'ProductType', ProductType FROM catalogue UNION ALL
    SELECT 'Position', Position FROM catalogue)
  WHERE value IS NOT NULL
)
SELECT column_name, value, replace(value, '-', '_') AS dash_style, replace(value, ' ', '_') AS space_style,
       replace(replace(replace(translate(value, '/ -', '___'), '___', '_'), '__', '_'), ',', '') AS slug_style,
       lower(value) AS lower_style
FROM v
