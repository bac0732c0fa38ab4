-- Distinct (edge, src, dst) links of both lists, with whether dst is a catalog asin.
WITH l AS (
  SELECT DISTINCT edge, src, dst FROM (
    SELECT 'also_buy' AS edge, asin AS src, unnest(also_buy) AS dst FROM book_meta
    UNION ALL
    SELECT 'also_view' AS edge, asin AS src, unnest(also_view) AS dst FROM book_meta
  ) WHERE dst IS NOT NULL
)
SELECT edge, src, dst, dst IN (SELECT asin FROM book_meta) AS in_catalog FROM l
