-- Form-encoded attribute values and the optional position link segment.
SELECT CategoryName, SubCategoryName, ProductType, Position,
       replace(replace(replace(url_encode(CategoryName), '%20', '+'), '%2A', '*'), '~', '%7E') AS enc_category,
       replace(replace(replace(url_encode(SubCategoryName), '%20', '+'), '%2A', '*'), '~', '%7E') AS enc_subcategory,
       replace(replace(replace(url_encode(ProductType), '%20', '+'), '%2A', '*'), '~', '%7E') AS enc_type,
       CASE WHEN coalesce(Position, '') IN ('', 'N/A') THEN '/' ELSE '/' || replace(replace(replace(url_encode(Position), '%20', '+'), '%2A', '*'), '~', '%7E') || '/' END AS position_segment
FROM (SELECT DISTINCT CategoryName, SubCategoryName, ProductType, Position FROM catalogue)
