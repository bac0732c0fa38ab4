-- Review rows per trimmed reading format for "Literature & Fiction" in any spelling.
WITH f AS (
  SELECT r.asin, regexp_replace(r.style['Format:'], '^\s+|\s+$', '', 'g') AS format
  FROM book_reviews r
)
SELECT f.format, CAST(count(*) AS BIGINT) AS review_count
FROM f JOIN book_meta b ON f.asin = b.asin
WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction'])
  AND f.format IS NOT NULL AND f.format <> '' AND f.format <> 'null'
GROUP BY f.format
