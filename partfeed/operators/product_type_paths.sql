-- 'Category > Sub-category > Type > Part' per distinct combination of listable listings.
SELECT CategoryName, SubCategoryName, ProductType, PartNumber,
       CategoryName || ' > ' || SubCategoryName || ' > ' || ProductType || ' > ' || PartNumber AS product_type
FROM (SELECT DISTINCT CategoryName, SubCategoryName, ProductType, PartNumber FROM catalogue
      WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel')
