-- Distinct sources pointing at each node through each link kind, self links ignored.
WITH l AS (
  SELECT DISTINCT edge, src, dst FROM (
    SELECT 'also_buy' AS edge, asin AS src, unnest(also_buy) AS dst FROM book_meta
    UNION ALL
    SELECT 'also_view' AS edge, asin AS src, unnest(also_view) AS dst FROM book_meta
  ) WHERE dst IS NOT NULL AND dst <> src
)
SELECT dst AS asin,
       CAST(count(*) FILTER (WHERE edge = 'also_buy') AS BIGINT) AS buy_in_degree,
       CAST(count(*) FILTER (WHERE edge = 'also_view') AS BIGINT) AS view_in_degree,
       dst IN (SELECT asin FROM book_meta) AS in_catalog
FROM l GROUP BY dst
