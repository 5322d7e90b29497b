-- Lower-case site paths category/type/position/part per distinct combination.
SELECT CategoryName, ProductType, Position, PartNumber,
       CASE WHEN coalesce(Position, '') IN ('', 'N/A')
            THEN lower(replace(replace(translate(replace(CategoryName, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) || '/' || lower(replace(replace(translate(replace(ProductType, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) || '/' || lower(replace(replace(translate(replace(PartNumber, ',', ''), '/ -', '___'), '___', '_'), '__', '_'))
            ELSE lower(replace(replace(translate(replace(CategoryName, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) || '/' || lower(replace(replace(translate(replace(ProductType, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) || '/' || lower(replace(replace(translate(replace(Position, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) || '/' || lower(replace(replace(translate(replace(PartNumber, ',', ''), '/ -', '___'), '___', '_'), '__', '_')) END AS url_path
FROM (SELECT DISTINCT CategoryName, ProductType, Position, PartNumber FROM catalogue)
