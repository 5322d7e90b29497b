-- Row and distinct part counts after the fitment, staging and publishing steps.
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
),
summary AS (
  SELECT PartNumber,
         coalesce(array_to_string(list_sort(list_distinct(list(SubModel))), ', '), '') AS sub_models,
         coalesce(array_to_string(list_sort(list_distinct(list(
           string_split(Engine, '-')[2] || 'C ' || string_split(Engine, '-')[1] || 'L '))), ', '), '') AS engines
  FROM fr WHERE PartNumber IS NOT NULL GROUP BY PartNumber
),
prices AS (SELECT DISTINCT PartNumber, Price, availability FROM price_list),
paired AS (
  SELECT DISTINCT fr.Partslink, fr.Position, fr.Year, fr.Make, fr.Model, fr.condition, fr.ItemLevelGTIN AS gtin,
         fr.CategoryName, fr.SubCategoryName, fr.ProductType AS ProType,
         CASE WHEN coalesce(fr.certification, '') IN ('', 'null')
              THEN fr.Description || '. It fits sub-model(s) (' || s.sub_models || ') and (' || s.engines || ') engine(s).'
              ELSE fr.Description || '. It fits sub-model(s) (' || s.sub_models || ') and a (' || s.engines
                   || ') engine(s). It is ' || fr.certification || ' certified.' END AS description,
         fr.ImageURL, p.availability, p.Price AS price,
         fr.CategoryName || ' > ' || fr.SubCategoryName || ' > ' || fr.ProductType || ' > ' || fr.PartNumber AS product_type,
         replace(replace(replace(url_encode(coalesce(nullif(CASE WHEN fr.condition IN ('Refurbished', 'refurbished') THEN fr.Make ELSE replace(replace(fr.Brand, 'Platinum Plus, Platinum Pro', 'Platinum Plus'), 'Platinum Plus, Diamond Standard', 'Platinum Plus') END, ''), '&')), '%20', '+'), '%2A', '*'), '~', '%7E') AS brand,
         fr.PartNumber AS mpn, fr.PartNumber AS item_group_id,
         CASE fr.certification WHEN 'NSF' THEN 'NSF Certified' WHEN 'CAPA' THEN 'CAPA Certified'
              WHEN 'NSF, CAPA' THEN 'NSF/CAPA Certified' ELSE fr.certification END AS certification,
         s.engines AS Engine
  FROM fr JOIN prices p ON p.PartNumber = fr.PartNumber JOIN summary s ON s.PartNumber = fr.PartNumber
),
staged AS (
  SELECT nullif(regexp_replace(Partslink, '^\s+|\s+$', '', 'g'), '') AS Partslink, nullif(regexp_replace(Position, '^\s+|\s+$', '', 'g'), '') AS Position, nullif(regexp_replace(Year, '^\s+|\s+$', '', 'g'), '') AS Year, nullif(regexp_replace(Make, '^\s+|\s+$', '', 'g'), '') AS Make, nullif(regexp_replace(Model, '^\s+|\s+$', '', 'g'), '') AS Model, nullif(regexp_replace(condition, '^\s+|\s+$', '', 'g'), '') AS condition, nullif(regexp_replace(gtin, '^\s+|\s+$', '', 'g'), '') AS gtin, nullif(regexp_replace(CategoryName, '^\s+|\s+$', '', 'g'), '') AS CategoryName, nullif(regexp_replace(SubCategoryName, '^\s+|\s+$', '', 'g'), '') AS SubCategoryName, nullif(regexp_replace(ProType, '^\s+|\s+$', '', 'g'), '') AS ProType, nullif(regexp_replace(description, '^\s+|\s+$', '', 'g'), '') AS description, nullif(regexp_replace(ImageURL, '^\s+|\s+$', '', 'g'), '') AS ImageURL, nullif(regexp_replace(availability, '^\s+|\s+$', '', 'g'), '') AS availability, nullif(regexp_replace(price, '^\s+|\s+$', '', 'g'), '') AS price, nullif(regexp_replace(product_type, '^\s+|\s+$', '', 'g'), '') AS product_type, nullif(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '') AS brand, nullif(regexp_replace(mpn, '^\s+|\s+$', '', 'g'), '') AS mpn, nullif(regexp_replace(item_group_id, '^\s+|\s+$', '', 'g'), '') AS item_group_id, nullif(regexp_replace(certification, '^\s+|\s+$', '', 'g'), '') AS certification, nullif(regexp_replace(Engine, '^\s+|\s+$', '', 'g'), '') AS Engine
  FROM paired
),
cats AS (
  SELECT DISTINCT * FROM (
    SELECT trim(substr(value, 1, strpos(value, '-') - 1)) AS category_id,
           trim(substr(value, strpos(value, '-') + 1)) AS category_path
    FROM taxonomy_lines WHERE strpos(value, '-') > 0)
  WHERE regexp_matches(category_id, '^[0-9]+$')
),
cleaned AS (
  SELECT DISTINCT Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType,
         left(description, 5000) AS description, ImageURL,
         CASE availability WHEN 'Y' THEN 'in stock' WHEN 'N' THEN 'out of stock' ELSE 'preorder' END AS availability,
         price, product_type, brand, mpn, item_group_id, certification, Engine
  FROM staged
),
categorized AS (
  SELECT s.*, coalesce((SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id) FROM cats c WHERE s.ProType <> '' AND contains(c.category_path, s.ProType)),
                        (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id) FROM cats c WHERE s.SubCategoryName <> '' AND contains(c.category_path, s.SubCategoryName)),
                        (SELECT first(c.category_id ORDER BY length(ltrim(c.category_id, '0')), ltrim(c.category_id, '0'), c.category_id) FROM cats c WHERE s.CategoryName <> '' AND contains(c.category_path, s.CategoryName)), '888') AS google_product_category
  FROM cleaned s
),
published AS (
  SELECT sha256(concat_ws('|', CASE WHEN Partslink IS NULL THEN '-' ELSE length(Partslink)::VARCHAR || ':' || Partslink END, CASE WHEN Position IS NULL THEN '-' ELSE length(Position)::VARCHAR || ':' || Position END, CASE WHEN Year IS NULL THEN '-' ELSE length(Year)::VARCHAR || ':' || Year END, CASE WHEN Make IS NULL THEN '-' ELSE length(Make)::VARCHAR || ':' || Make END, CASE WHEN Model IS NULL THEN '-' ELSE length(Model)::VARCHAR || ':' || Model END, CASE WHEN condition IS NULL THEN '-' ELSE length(condition)::VARCHAR || ':' || condition END, CASE WHEN gtin IS NULL THEN '-' ELSE length(gtin)::VARCHAR || ':' || gtin END, CASE WHEN CategoryName IS NULL THEN '-' ELSE length(CategoryName)::VARCHAR || ':' || CategoryName END, CASE WHEN SubCategoryName IS NULL THEN '-' ELSE length(SubCategoryName)::VARCHAR || ':' || SubCategoryName END, CASE WHEN ProType IS NULL THEN '-' ELSE length(ProType)::VARCHAR || ':' || ProType END, CASE WHEN description IS NULL THEN '-' ELSE length(description)::VARCHAR || ':' || description END, CASE WHEN ImageURL IS NULL THEN '-' ELSE length(ImageURL)::VARCHAR || ':' || ImageURL END, CASE WHEN availability IS NULL THEN '-' ELSE length(availability)::VARCHAR || ':' || availability END, CASE WHEN price IS NULL THEN '-' ELSE length(price)::VARCHAR || ':' || price END, CASE WHEN product_type IS NULL THEN '-' ELSE length(product_type)::VARCHAR || ':' || product_type END, CASE WHEN brand IS NULL THEN '-' ELSE length(brand)::VARCHAR || ':' || brand END, CASE WHEN mpn IS NULL THEN '-' ELSE length(mpn)::VARCHAR || ':' || mpn END, CASE WHEN item_group_id IS NULL THEN '-' ELSE length(item_group_id)::VARCHAR || ':' || item_group_id END, CASE WHEN certification IS NULL THEN '-' ELSE length(certification)::VARCHAR || ':' || certification END, CASE WHEN Engine IS NULL THEN '-' ELSE length(Engine)::VARCHAR || ':' || Engine END)) AS id,
         Partslink, Position, Year, Make, Model, condition, gtin, CategoryName, SubCategoryName, ProType, description,
         replace(ImageURL, 'http://', 'https://') AS ImageURL, availability, price,
         replace(replace(product_type, '&', '&amp;'), '>', '&gt;') AS product_type,
         brand, mpn, item_group_id, certification, Engine, google_product_category
  FROM categorized
)
SELECT 'listable_fitment' AS stage, * FROM (SELECT count(*) AS n_rows, count(DISTINCT PartNumber) + CASE WHEN count(PartNumber) < count(*) THEN 1 ELSE 0 END AS n_parts FROM fr)
UNION ALL SELECT 'staged', * FROM (SELECT count(*) AS n_rows, count(DISTINCT mpn) + CASE WHEN count(mpn) < count(*) THEN 1 ELSE 0 END AS n_parts FROM staged)
UNION ALL SELECT 'published', * FROM (SELECT count(*) AS n_rows, count(DISTINCT mpn) + CASE WHEN count(mpn) < count(*) THEN 1 ELSE 0 END AS n_parts FROM published)
