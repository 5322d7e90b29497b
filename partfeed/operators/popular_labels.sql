-- Part type label and popularity override per distinct (type, certification, flag).
SELECT ProductType, certification, popular, base_label,
       CASE WHEN popular = 'popular' THEN 'popular' ELSE base_label END AS custom_label
FROM (SELECT ProductType, certification, popular, CASE WHEN ProductType IS NULL THEN NULL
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
            ELSE 'Certified' END AS base_label
      FROM (SELECT *, CASE certification WHEN 'NSF' THEN 'NSF Certified' WHEN 'CAPA' THEN 'CAPA Certified' WHEN 'NSF, CAPA' THEN 'NSF/CAPA Certified' ELSE certification END AS cert_text FROM (SELECT DISTINCT ProductType, certification, popular FROM catalogue)))
