-- Extended description per distinct (part, description, certification) of the fitment rows.
WITH listable AS (
  SELECT DISTINCT PartNumber, ProductType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
         Position, SubCategoryName, Fitment, Price_Primary, skuid, certification, Partslink, condition
  FROM catalogue
  WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel'
),
entries AS (
  SELECT *, unnest(CASE WHEN Fitment IS NULL THEN NULL
                        WHEN Fitment <> '' AND regexp_replace(Fitment, ',+$', '') = '' THEN []::VARCHAR[]
                        ELSE string_split(regexp_replace(Fitment, ',+$', ''), ',') END) AS entry
  FROM listable
),
fr AS (
  SELECT DISTINCT PartNumber, ProductType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
         Position, SubCategoryName, Price_Primary,
         CASE WHEN condition IN ('Remanufactured', 'remanufactured') THEN 'refurbished' ELSE condition END AS condition,
         skuid, certification, Partslink,
         string_split(entry, '/')[1] AS Year, string_split(entry, '/')[2] AS Make,
         string_split(entry, '/')[3] AS Model, string_split(entry, '/')[4] AS SubModel,
         string_split(entry, '/')[5] AS Engine
  FROM entries
)
,
summary AS (
  SELECT PartNumber,
         coalesce(array_to_string(list_sort(list_distinct(list(SubModel))), ', '), '') AS sub_models,
         coalesce(array_to_string(list_sort(list_distinct(list(
           string_split(Engine, '-')[2] || 'C ' || string_split(Engine, '-')[1] || 'L '))), ', '), '') AS engines
  FROM fr WHERE PartNumber IS NOT NULL GROUP BY PartNumber
)
SELECT k.PartNumber, k.source_description, k.certification,
       CASE WHEN coalesce(k.certification, '') IN ('', 'null')
            THEN k.source_description || '. It fits sub-model(s) (' || s.sub_models || ') and (' || s.engines || ') engine(s).'
            ELSE k.source_description || '. It fits sub-model(s) (' || s.sub_models || ') and a (' || s.engines
                 || ') engine(s). It is ' || k.certification || ' certified.' END AS fitment_description
FROM (SELECT DISTINCT PartNumber, Description AS source_description, certification FROM fr WHERE PartNumber IS NOT NULL) k
JOIN summary s ON s.PartNumber = k.PartNumber
