-- Listable parts without any price row, with their listing counts.
SELECT PartNumber, count(*) AS n_listings
FROM (SELECT DISTINCT PartNumber, ProductType, Brand, CategoryName, Description, ImageURL, ItemLevelGTIN,
             Position, SubCategoryName, Fitment, Price_Primary, skuid, certification, Partslink, condition
      FROM catalogue
      WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel') l
WHERE PartNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM price_list p WHERE p.PartNumber = l.PartNumber)
GROUP BY PartNumber
