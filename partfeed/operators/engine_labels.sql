-- Each distinct engine code of the fitment rows, split into liters and cylinders.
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
SELECT Engine, string_split(Engine, '-')[1] AS Liter, string_split(Engine, '-')[2] AS Cylinders,
       string_split(Engine, '-')[2] || 'C ' || string_split(Engine, '-')[1] || 'L ' AS engine_label
FROM (SELECT DISTINCT Engine FROM fr)
