-- Five largest formats of "Literature & Fiction" plus one row for all others, with percentages.
WITH f AS (
  SELECT r.asin, regexp_replace(r.style['Format:'], '^\s+|\s+$', '', 'g') AS format
  FROM book_reviews r
), counts AS (
  SELECT f.format, count(*) AS review_count
  FROM f JOIN book_meta b ON f.asin = b.asin
  WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction'])
    AND f.format IS NOT NULL AND f.format <> '' AND f.format <> 'null'
  GROUP BY f.format
), ranked AS (
  SELECT format, review_count, row_number() OVER (ORDER BY review_count DESC, format) AS position
  FROM counts
), total AS (SELECT sum(review_count) AS t FROM counts),
rows_ AS (
  SELECT position, format, review_count FROM ranked WHERE position <= 5
  UNION ALL
  SELECT (SELECT count(*) FROM ranked WHERE position <= 5) + 1, 'All other formats',
         coalesce((SELECT sum(review_count) FROM ranked WHERE position > 5), 0)
  FROM total WHERE t IS NOT NULL
)
SELECT CAST(position AS INTEGER) AS position, format, CAST(review_count AS BIGINT) AS review_count,
       ((20000 * review_count + (SELECT t FROM total)) // (2 * (SELECT t FROM total))) / 100.0 AS pct
FROM rows_
