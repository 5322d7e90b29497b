-- Sold-out parts per vehicle, each with the cheapest part in stock of the same type and position.
WITH rows AS (
    SELECT mpn, ProType, CASE WHEN Position NOT IN ('', 'null', 'N/A') THEN Position END AS Position, Year, Make, Model, availability,
        CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') THEN try_cast(trim(price) AS DOUBLE) END AS price
    FROM staged_listings
    WHERE mpn IS NOT NULL AND ProType IS NOT NULL AND Year IS NOT NULL AND Make IS NOT NULL AND Model IS NOT NULL
), sold_out AS (
    SELECT mpn, ProType, Position, Year, Make, Model
    FROM rows
    GROUP BY ALL
    HAVING coalesce(bool_or(availability = 'N'), false) AND NOT coalesce(bool_or(availability = 'Y'), false)
), candidates AS (
    SELECT *
    FROM rows
    WHERE availability = 'Y' AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ProType, Position, Year, Make, Model ORDER BY price, mpn) = 1
)
SELECT s.*, c.mpn AS substitute_mpn, c.price AS substitute_price
FROM sold_out s
LEFT JOIN candidates c
    ON s.ProType = c.ProType AND s.Position IS NOT DISTINCT FROM c.Position AND s.Year = c.Year AND s.Make = c.Make AND s.Model = c.Model
