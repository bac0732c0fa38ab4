-- Review statistics for every catalog asin, unreviewed ones with zeros.
WITH s AS (
  SELECT asin, count(*) AS n, count(reviewerID) AS c, sum(overall) AS rs, avg(overall) AS a
  FROM book_reviews GROUP BY asin
)
SELECT b.asin, CAST(coalesce(s.n, 0) AS BIGINT) AS review_rows, CAST(coalesce(s.c, 0) AS BIGINT) AS review_count,
       s.rs AS rating_sum, s.a AS avg_rating
FROM (SELECT DISTINCT asin FROM book_meta) b LEFT JOIN s ON b.asin = s.asin
