-- Rounded mean rating per review year of "Literature & Fiction"; unreadable dates form a null year.
WITH r AS (
  SELECT asin, overall,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
)
SELECT r.y AS year,
       CASE WHEN count(r.overall) > 0 THEN
         ((200 * CAST(sum(r.overall) AS BIGINT) + count(r.overall)) // (2 * count(r.overall))) / 100.0 END AS avg_rating
FROM r JOIN book_meta b ON r.asin = b.asin
WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction'])
GROUP BY r.y
