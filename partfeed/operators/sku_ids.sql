-- Dash-joined SKU ids per distinct (part, type, position).
SELECT PartNumber, ProductType, Position,
       PartNumber || '-' || ProductType || coalesce('-' || nullif(Position, ''), '') AS sku_id
FROM (SELECT DISTINCT PartNumber, ProductType, Position FROM catalogue)
