-- Reviews and mean rating per clean author and review year, each review once per author.
WITH a AS (
  SELECT DISTINCT asin, regexp_replace(brand, '(?s)^Visit Amazon''s (.*) Page$', '\1') AS author
  FROM book_meta WHERE brand IS NOT NULL AND brand <> ''
), r AS (
  SELECT asin, overall,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
)
SELECT a.author, r.y AS year, CAST(count(*) AS BIGINT) AS review_count, avg(r.overall) AS avg_rating
FROM r JOIN a ON r.asin = a.asin
WHERE r.y IS NOT NULL AND a.author <> ''
GROUP BY a.author, r.y
