-- Reviewers by first year, and how many of them are active in each later year.
WITH y AS (
  SELECT DISTINCT reviewerID AS r,
         CAST(year(try_strptime(reviewTime, '%m %d, %Y')) AS INTEGER) AS y
  FROM book_reviews
  WHERE reviewerID IS NOT NULL AND regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
), c AS (
  SELECT r, y, min(y) OVER (PARTITION BY r) AS c FROM y WHERE y IS NOT NULL
), s AS (
  SELECT c, count(DISTINCT r) AS size FROM c GROUP BY c
)
SELECT c.c AS cohort_year, c.y - c.c AS years_later, any_value(s.size) AS cohort_size, count(*) AS active,
       count(*) / any_value(s.size) AS share
FROM c JOIN s ON s.c = c.c
GROUP BY c.c, c.y
