-- Rounded mean rating and reviews per top-level shelf and review year, each review once per shelf.
WITH s AS (
  SELECT DISTINCT asin, replace(category[2], '&amp;', '&') AS shelf FROM book_meta
), r AS (
  SELECT asin, overall,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
)
SELECT s.shelf, r.y AS year, CAST(count(*) AS BIGINT) AS review_count,
       CASE WHEN count(r.overall) > 0 THEN
         ((200 * CAST(sum(r.overall) AS BIGINT) + count(r.overall)) // (2 * count(r.overall))) / 100.0 END AS avg_rating
FROM r JOIN s ON r.asin = s.asin
WHERE s.shelf IS NOT NULL AND r.y IS NOT NULL
GROUP BY s.shelf, r.y
