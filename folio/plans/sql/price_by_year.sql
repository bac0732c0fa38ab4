-- Review-weighted mean listing price per year 2010-2018 for "Literature & Fiction".
WITH r AS (
  SELECT asin,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
), b AS (
  SELECT asin, category, replace(replace(price, '$', ''), ',', '') AS bare FROM book_meta
), bp AS (
  SELECT asin, category,
         CASE WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(bare AS DECIMAL(12,2)) END AS price
  FROM b
)
SELECT r.y AS year, CAST(sum(bp.price) AS DOUBLE) / count(bp.price) AS avg_price
FROM r JOIN bp ON r.asin = bp.asin
WHERE list_has_any(bp.category, ['Literature & Fiction', 'Literature &amp; Fiction'])
  AND r.y BETWEEN 2010 AND 2018 AND bp.price IS NOT NULL
GROUP BY r.y
