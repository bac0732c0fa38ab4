-- Per clean author: books, priced books, price range, review rows and mean rating of their books.
WITH b AS (
  SELECT regexp_replace(brand, '(?s)^Visit Amazon''s (.*) Page$', '\1') AS author, asin,
         CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price
  FROM book_meta
), ab AS (
  SELECT author, asin, min(price) AS min_price, max(price) AS max_price, count(price) AS prices
  FROM b WHERE author IS NOT NULL AND author <> '' GROUP BY author, asin
), s AS (
  SELECT asin, count(*) AS n, sum(overall) AS rs, count(overall) AS rated FROM book_reviews GROUP BY asin
)
SELECT ab.author, CAST(count(*) AS BIGINT) AS books, CAST(count(*) FILTER (WHERE prices > 0) AS BIGINT) AS priced_books,
       min(min_price) AS min_price, max(max_price) AS max_price,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS review_rows,
       sum(s.rs) / nullif(sum(s.rated), 0) AS avg_rating
FROM ab LEFT JOIN s ON ab.asin = s.asin
GROUP BY ab.author
