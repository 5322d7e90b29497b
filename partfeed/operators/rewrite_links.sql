-- Mobile link, link depth and vehicle and static product-page links of each listing link.
WITH f AS (
  SELECT link_id, mpn, link,
         CASE WHEN link IS NULL THEN NULL
              WHEN link <> '' AND regexp_replace(link, '/+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(link, '/+$', ''), '/') END AS parts
  FROM listing_links
)
SELECT link_id, mpn,
       regexp_replace(link, '^(https?://)www\.', '\1m.') AS mobile_link,
       len(parts)::INTEGER AS link_depth,
       CASE WHEN len(parts) >= 3 THEN
         'https://www.partsyard.example/pdp/' ||
         CASE WHEN len(parts) >= 7 THEN array_to_string(parts[4:len(parts) - 3], '/') ELSE '' END ||
         '?year=' || parts[len(parts) - 2] || '&make=' || parts[len(parts) - 1] || '&model=' || parts[len(parts)] END AS vehicle_pdp,
       regexp_replace(link, '^(https?://[^/]+/)', '\1pdp/') AS static_pdp
FROM f
