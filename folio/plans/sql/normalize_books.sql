-- Typed catalog rows: clean author, decoded category path and numeric price.
SELECT asin, title, brand,
       regexp_replace(brand, '(?s)^Visit Amazon''s (.*) Page$', '\1') AS author,
       category,
       list_transform(category, lambda x: replace(x, '&amp;', '&')) AS category_path,
       price AS price_raw,
       CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price,
       also_buy, also_view
FROM book_meta
