-- Sentence-case titles from distinct descriptions.
SELECT Description, upper(left(t, 1)) || substr(t, 2) AS clean_title
FROM (SELECT Description,
             lower(replace(replace(translate(Description, ';[]', ' ()'), '   ', ' '), '  ', ' ')) AS t
      FROM (SELECT DISTINCT Description FROM catalogue WHERE Description IS NOT NULL))
