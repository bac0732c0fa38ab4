-- Catalog rows breaking each quality rule.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE title IS NULL) AS null_title,
    count(*) FILTER (WHERE brand IS NULL OR brand = '') AS null_brand,
    count(*) FILTER (WHERE category IS NULL OR len(category) = 0) AS no_category,
    count(*) FILTER (WHERE price IS NULL OR price = '') AS no_price,
    count(*) FILTER (WHERE price <> '' AND NOT regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9]{1,2})?')) AS bad_price,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM book_meta GROUP BY asin HAVING count(*) > 1)) AS repeated_asin
  FROM book_meta
)
SELECT 'null_title' AS rule, CAST(null_title AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'null_brand', CAST(null_brand AS BIGINT) FROM c
UNION ALL SELECT 'no_category', CAST(no_category AS BIGINT) FROM c
UNION ALL SELECT 'no_price', CAST(no_price AS BIGINT) FROM c
UNION ALL SELECT 'bad_price', CAST(bad_price AS BIGINT) FROM c
UNION ALL SELECT 'repeated_asin', CAST(repeated_asin AS BIGINT) FROM c
