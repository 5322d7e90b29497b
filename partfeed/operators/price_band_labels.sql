-- Price band per distinct staged price.
SELECT price, CASE WHEN NOT regexp_matches(price, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') THEN NULL
            WHEN TRY_CAST(trim(price) AS DOUBLE) <= 100 THEN '<100'
            WHEN TRY_CAST(trim(price) AS DOUBLE) <= 200 THEN '<200'
            WHEN TRY_CAST(trim(price) AS DOUBLE) > 200 THEN '>200' END AS price_band
FROM (SELECT DISTINCT price FROM staged_listings)
