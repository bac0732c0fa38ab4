-- Lenient price range: only '$' stripped, whole-dollar part compared with 10 to 40.
WITH q AS (
  SELECT brand, title, TRY_CAST(replace(price, '$', '') AS DOUBLE) AS price FROM book_meta
)
SELECT brand AS author, title, avg(price) AS avg_price
FROM q
WHERE contains(brand, 'or') AND floor(price) BETWEEN 10 AND 40
GROUP BY brand, title
