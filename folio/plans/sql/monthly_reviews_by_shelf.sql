-- Reviews and mean rating per top-level shelf and review month.
WITH r AS (
  SELECT asin, overall,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                                       THEN try_strptime(reviewTime, '%m %d, %Y') END) AS DATE) AS month
  FROM book_reviews
), b AS (SELECT asin, replace(category[2], '&amp;', '&') AS shelf FROM book_meta)
SELECT b.shelf, r.month, CAST(count(*) AS BIGINT) AS review_count, avg(r.overall) AS avg_rating
FROM r JOIN b ON r.asin = b.asin
WHERE b.shelf IS NOT NULL AND r.month IS NOT NULL
GROUP BY b.shelf, r.month
