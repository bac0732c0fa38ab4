-- For every catalog book, the five best-rated catalog books whose also-bought list names it.
WITH edges AS (
  SELECT DISTINCT e.seed AS seed_asin, e.rec AS rec_asin
  FROM (SELECT asin AS rec, unnest(also_buy) AS seed FROM book_meta) e
  WHERE e.seed IS NOT NULL AND e.seed IN (SELECT asin FROM book_meta)
), stats AS (
  SELECT asin, count(reviewerID) AS review_count, avg(overall) AS avg_rating FROM book_reviews GROUP BY asin
), scored AS (
  SELECT e.seed_asin, e.rec_asin, coalesce(s.review_count, 0) AS review_count, s.avg_rating
  FROM edges e LEFT JOIN stats s ON e.rec_asin = s.asin
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seed_asin
                               ORDER BY avg_rating DESC NULLS LAST, review_count DESC, rec_asin) AS rank
  FROM scored
)
SELECT seed_asin, CAST(rank AS INTEGER) AS rank, rec_asin, CAST(review_count AS BIGINT) AS review_count, avg_rating
FROM ranked WHERE rank <= 5
