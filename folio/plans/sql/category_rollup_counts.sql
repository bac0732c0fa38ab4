-- Reviews under every decoded category path prefix.
WITH p AS (
  SELECT asin, list_transform(category, lambda x: replace(x, '&amp;', '&')) AS path FROM book_meta WHERE len(category) > 0
), pre AS (
  SELECT asin, path, unnest(generate_series(1, len(path))) AS depth FROM p
), k AS (
  SELECT asin, '[' || array_to_string(list_slice(path, 1, depth), ', ') || ']' AS category, CAST(depth AS INTEGER) AS depth FROM pre
)
SELECT k.category, min(k.depth) AS depth, CAST(count(*) AS BIGINT) AS review_count
FROM book_reviews r JOIN k ON r.asin = k.asin
GROUP BY k.category
