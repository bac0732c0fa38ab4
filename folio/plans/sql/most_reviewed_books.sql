-- The 50 books with the most reviews (rows with a reviewer id), with every listing's title.
WITH per_book AS (
  SELECT asin, count(reviewerID) AS review_count,
         CAST(sum(overall) AS BIGINT) AS s, count(overall) AS n
  FROM book_reviews GROUP BY asin
), top AS (
  SELECT * FROM per_book ORDER BY review_count DESC, asin LIMIT 50
)
SELECT t.asin, b.title, CAST(t.review_count AS BIGINT) AS review_count,
       CASE WHEN t.n > 0 THEN ((200 * t.s + t.n) // (2 * t.n)) / 100.0 END AS avg_rating
FROM top t LEFT JOIN book_meta b ON t.asin = b.asin
