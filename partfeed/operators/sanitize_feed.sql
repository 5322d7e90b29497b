-- Secure image links and escaped product type paths.
SELECT mpn, replace(ImageURL, 'http://', 'https://') AS ImageURL,
       replace(replace(product_type, '&', '&amp;'), '>', '&gt;') AS product_type
FROM staged_listings
