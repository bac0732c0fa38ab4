-- Pairs of books naming each other in their also-bought lists.
WITH e AS (
  SELECT DISTINCT asin AS src, unnest(also_buy) AS dst FROM book_meta
)
SELECT DISTINCT a.src AS asin_a, a.dst AS asin_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
