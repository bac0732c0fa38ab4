-- Numeric price of every listing: '$' and ',' removed, plain decimal with at most two places.
SELECT asin, price AS price_raw,
       CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price
FROM book_meta
