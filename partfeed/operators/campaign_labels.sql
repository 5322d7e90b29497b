-- Both campaign labels of every priced listable part and price.
WITH pairs AS (
  SELECT DISTINCT c.PartNumber, c.ProductType, c.certification, c.popular, p.Price
  FROM catalogue c JOIN price_list p ON p.PartNumber = c.PartNumber
  WHERE c.ImageURL IS NOT NULL AND c.ProductType IS NOT NULL AND c.ProductType <> 'Wheel'
)
SELECT PartNumber, ProductType, certification, popular, Price,
       CASE WHEN popular = 'popular' THEN 'popular' ELSE CASE WHEN ProductType IS NULL THEN NULL
            WHEN cert_text = 'NSF/CAPA Certified' THEN 'Certified'
            WHEN contains(ProductType, 'Fuel Tank') THEN 'Fuel Tanks'
            WHEN contains(ProductType, 'A/C Condenser') THEN 'A/C Condensers'
            WHEN contains(ProductType, 'Grille') THEN 'Grilles'
            WHEN contains(ProductType, 'Hood') THEN 'Hood'
            WHEN contains(ProductType, 'Bumper Cover') THEN 'Bumper Covers'
            WHEN contains(ProductType, 'Wheel') AND ProductType <> 'Wheel Cover' THEN 'Wheels'
            WHEN ProductType = 'Wheel Cover' THEN 'Wheel Covers'
            WHEN contains(ProductType, 'Tail Light') THEN 'Tail Lights'
            WHEN contains(ProductType, 'Headlight') THEN 'Headlights'
            WHEN contains(ProductType, 'Bumper') THEN 'Bumpers'
            WHEN contains(ProductType, 'Fender') THEN 'Fenders'
            WHEN contains(ProductType, 'Mirror') THEN 'Mirrors'
            ELSE 'Certified' END END AS custom_label_0,
       CASE WHEN NOT regexp_matches(Price, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN NULL
            WHEN TRY_CAST(trim(Price) AS DOUBLE) <= 100 THEN '<100'
            WHEN TRY_CAST(trim(Price) AS DOUBLE) <= 200 THEN '<200'
            WHEN TRY_CAST(trim(Price) AS DOUBLE) > 200 THEN '>200' END AS custom_label_1
FROM (SELECT *, CASE certification WHEN 'NSF' THEN 'NSF Certified' WHEN 'CAPA' THEN 'CAPA Certified' WHEN 'NSF, CAPA' THEN 'NSF/CAPA Certified' ELSE certification END AS cert_text FROM pairs)
