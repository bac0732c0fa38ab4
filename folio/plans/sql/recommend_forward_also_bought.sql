-- The seed's own also-bought targets that are catalog books, with their review statistics.
WITH seed AS (
  SELECT min(asin) AS asin FROM book_meta WHERE contains(title, '(Book 1)')
), t AS (
  SELECT DISTINCT unnest(b.also_buy) AS asin FROM book_meta b, seed s WHERE b.asin = s.asin
), tc AS (
  SELECT asin FROM t WHERE asin IS NOT NULL AND asin IN (SELECT asin FROM book_meta)
)
SELECT tc.asin, CAST(count(r.reviewerID) AS BIGINT) AS review_count, avg(r.overall) AS avg_rating
FROM tc LEFT JOIN book_reviews r ON tc.asin = r.asin
GROUP BY tc.asin
