-- Each distinct condition and its feed value.
SELECT source_condition,
       CASE WHEN source_condition IN ('Remanufactured', 'remanufactured') THEN 'refurbished'
            ELSE source_condition END AS condition_out
FROM (SELECT DISTINCT condition AS source_condition FROM catalogue)
