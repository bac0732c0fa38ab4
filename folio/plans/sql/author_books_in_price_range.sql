-- Mean price per raw brand and title for brands containing 'or', priced 10 to 40 dollars.
WITH p AS (
  SELECT brand, title, replace(replace(price, '$', ''), ',', '') AS bare FROM book_meta
), q AS (
  SELECT brand, title,
         CASE WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(bare AS DECIMAL(12,2)) END AS price
  FROM p
)
SELECT brand AS author, title, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM q
WHERE contains(brand, 'or') AND price BETWEEN 10 AND 40
GROUP BY brand, title
