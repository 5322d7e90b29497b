-- Distinct price rows of listable parts.
SELECT DISTINCT PartNumber, Price, availability FROM price_list
WHERE PartNumber IN (SELECT PartNumber FROM catalogue
                     WHERE ImageURL IS NOT NULL AND ProductType IS NOT NULL AND ProductType <> 'Wheel')
