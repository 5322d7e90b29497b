-- Titles led by part number and OE number, with capitalised position words when known.
SELECT PartNumber, OENumber, Position, ProductType,
       PartNumber || ' | ' || CASE WHEN coalesce(OENumber, '') IN ('', 'null') THEN '' ELSE OENumber || ' | ' END ||
       CASE WHEN coalesce(Position, '') IN ('', 'null', 'N/A') THEN ProductType
            ELSE array_to_string(list_transform(
                   CASE WHEN regexp_replace(Position, '_+$', '') = '' THEN []::VARCHAR[]
                        ELSE string_split(regexp_replace(Position, '_+$', ''), '_') END,
                   lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') || ' ' || ProductType END AS part_title
FROM (SELECT DISTINCT PartNumber, OENumber, Position, ProductType FROM catalogue)
