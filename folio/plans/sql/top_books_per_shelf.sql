-- Ten most reviewed books per top-level shelf, ties by asin.
WITH s AS (SELECT DISTINCT asin, replace(category[2], '&amp;', '&') AS shelf FROM book_meta),
c AS (SELECT asin, count(*) AS n FROM book_reviews GROUP BY asin),
ranked AS (
  SELECT s.shelf, s.asin, c.n, row_number() OVER (PARTITION BY s.shelf ORDER BY c.n DESC, s.asin) AS rk
  FROM s JOIN c ON s.asin = c.asin WHERE s.shelf IS NOT NULL
)
SELECT shelf, CAST(rk AS INTEGER) AS rank, asin, CAST(n AS BIGINT) AS review_count FROM ranked WHERE rk <= 10
