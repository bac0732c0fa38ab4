-- Clean author for every distinct non-null brand text.
SELECT brand, regexp_replace(brand, '(?s)^Visit Amazon''s (.*) Page$', '\1') AS author,
       CAST(count(*) AS BIGINT) AS listing_count
FROM book_meta WHERE brand IS NOT NULL GROUP BY brand
