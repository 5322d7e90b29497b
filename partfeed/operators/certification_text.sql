-- Each distinct certification code and its display text.
SELECT source_certification,
       CASE source_certification WHEN 'NSF' THEN 'NSF Certified' WHEN 'CAPA' THEN 'CAPA Certified'
            WHEN 'NSF, CAPA' THEN 'NSF/CAPA Certified' ELSE source_certification END AS certification
FROM (SELECT DISTINCT certification AS source_certification FROM catalogue)
