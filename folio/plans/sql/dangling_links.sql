-- Distinct links whose target is no catalog asin.
WITH l AS (
  SELECT 'also_buy' AS edge, asin, unnest(also_buy) AS target FROM book_meta
  UNION ALL
  SELECT 'also_view' AS edge, asin, unnest(also_view) AS target FROM book_meta
)
SELECT DISTINCT edge, asin, target FROM l
WHERE target IS NOT NULL AND target NOT IN (SELECT asin FROM book_meta)
