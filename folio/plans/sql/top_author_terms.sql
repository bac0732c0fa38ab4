-- Word-cloud terms of the 20 leading raw authors of "Literature & Fiction".
WITH a AS (
  SELECT b.brand AS author,
         CASE WHEN count(r.overall) > 0 THEN
           ((200 * CAST(sum(r.overall) AS BIGINT) + count(r.overall)) // (2 * count(r.overall))) / 100.0 END AS avg_rating,
         count(*) AS review_count
  FROM book_reviews r JOIN book_meta b ON r.asin = b.asin
  WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction']) AND b.brand IS NOT NULL
  GROUP BY b.brand
), lead_ AS (
  SELECT author FROM a ORDER BY avg_rating DESC NULLS LAST, review_count DESC, author LIMIT 20
), t AS (
  SELECT replace(regexp_replace(author, '(?s)^Visit Amazon''s (.*) Page$', '\1'), ' ', '') AS term FROM lead_
)
SELECT term, CAST(count(*) AS BIGINT) AS weight FROM t WHERE term <> '' GROUP BY term
