-- Lenient yearly price 2010-2018 for "Literature & Fiction": '$' stripped only, mean cut to four characters.
WITH r AS (
  SELECT asin,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
), bp AS (
  SELECT asin, category, TRY_CAST(replace(price, '$', '') AS DOUBLE) AS price FROM book_meta
), m AS (
  SELECT r.y AS year, avg(bp.price) AS mean
  FROM r JOIN bp ON r.asin = bp.asin
  WHERE list_has_any(bp.category, ['Literature & Fiction', 'Literature &amp; Fiction'])
    AND r.y BETWEEN 2010 AND 2018 AND bp.price IS NOT NULL
  GROUP BY r.y
)
SELECT year, TRY_CAST(substr(CAST(mean AS VARCHAR), 1, 4) AS DOUBLE) AS avg_price FROM m
