-- Columns, positions, types and row counts of the feed tables.
SELECT c.table_name, c.column_name, c.ordinal_position::INTEGER AS ordinal,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(c.data_type) END AS data_type,
       n.row_count
FROM information_schema.columns c
JOIN (SELECT 'catalogue' AS t, count(*) AS row_count FROM catalogue UNION ALL
      SELECT 'price_list', count(*) FROM price_list UNION ALL
      SELECT 'staged_listings', count(*) FROM staged_listings UNION ALL
      SELECT 'taxonomy_lines', count(*) FROM taxonomy_lines UNION ALL
      SELECT 'listing_links', count(*) FROM listing_links UNION ALL
      SELECT 'stream_lines', count(*) FROM stream_lines) n ON n.t = c.table_name
