-- Reviews per decoded single label at any depth, with the distinct books behind them.
WITH l AS (
  SELECT asin, unnest(list_distinct(list_transform(category, lambda x: replace(x, '&amp;', '&')))) AS label
  FROM book_meta
)
SELECT l.label, CAST(count(*) AS BIGINT) AS review_count, CAST(count(DISTINCT l.asin) AS BIGINT) AS book_count
FROM book_reviews r JOIN l ON r.asin = l.asin
WHERE l.label IS NOT NULL
GROUP BY l.label
