-- Campaign label per distinct (part type, certification) of the staged listings.
SELECT ProType, certification, CASE WHEN ProType IS NULL THEN NULL
            WHEN certification = 'NSF/CAPA Certified' THEN 'Certified'
            WHEN contains(ProType, 'Fuel Tank') THEN 'Fuel Tanks'
            WHEN contains(ProType, 'A/C Condenser') THEN 'A/C Condensers'
            WHEN contains(ProType, 'Grille') THEN 'Grilles'
            WHEN contains(ProType, 'Hood') THEN 'Hood'
            WHEN contains(ProType, 'Bumper Cover') THEN 'Bumper Covers'
            WHEN contains(ProType, 'Wheel') AND ProType <> 'Wheel Cover' THEN 'Wheels'
            WHEN ProType = 'Wheel Cover' THEN 'Wheel Covers'
            WHEN contains(ProType, 'Tail Light') THEN 'Tail Lights'
            WHEN contains(ProType, 'Headlight') THEN 'Headlights'
            WHEN contains(ProType, 'Bumper') THEN 'Bumpers'
            WHEN contains(ProType, 'Fender') THEN 'Fenders'
            WHEN contains(ProType, 'Mirror') THEN 'Mirrors'
            ELSE 'Certified' END AS label
FROM (SELECT DISTINCT ProType, certification FROM staged_listings)
