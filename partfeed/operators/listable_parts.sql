-- Distinct catalogue listings with an image and a part type other than exactly 'Wheel'.
SELECT DISTINCT PartNumber, ProductType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
       Position, SubCategoryName, Fitment, Price_Primary, skuid, certification, Partslink, condition
FROM catalogue
WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel'
