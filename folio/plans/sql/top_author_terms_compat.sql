-- Word-cloud terms built leniently: 19 of more than 20 leading authors, wrapper words deleted anywhere.
WITH a AS (
  SELECT b.brand AS author,
         CASE WHEN count(r.overall) > 0 THEN
           ((200 * CAST(sum(r.overall) AS BIGINT) + count(r.overall)) // (2 * count(r.overall))) / 100.0 END AS avg_rating,
         count(*) AS review_count
  FROM book_reviews r JOIN book_meta b ON r.asin = b.asin
  WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction']) AND b.brand IS NOT NULL
  GROUP BY b.brand
), ranked AS (
  SELECT author, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, review_count DESC, author) AS pos,
         count(*) OVER () AS total
  FROM a
), t AS (
  SELECT replace(replace(replace(author, 'Visit Amazon''s ', ''), ' Page', ''), ' ', '') AS term
  FROM ranked WHERE pos <= CASE WHEN total > 20 THEN 19 ELSE total END
)
SELECT term, CAST(count(*) AS BIGINT) AS weight FROM t WHERE term <> '' GROUP BY term
