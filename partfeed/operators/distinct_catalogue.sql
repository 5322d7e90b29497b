-- Distinct rows of the 15 catalogue feed columns.
SELECT DISTINCT PartNumber, ProductType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
       Position, SubCategoryName, Fitment, Price_Primary, skuid, certification, Partslink, condition
FROM catalogue
