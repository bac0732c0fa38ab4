-- Books two also-bought steps from asin 0000000000, beyond its direct list.
WITH hop1 AS (
  SELECT DISTINCT unnest(also_buy) AS asin FROM book_meta WHERE asin = '0000000000'
), hop2 AS (
  SELECT DISTINCT b.asin AS src, unnest(b.also_buy) AS dst FROM book_meta b WHERE b.asin IN (SELECT asin FROM hop1 WHERE asin IS NOT NULL)
)
SELECT dst AS asin, CAST(count(DISTINCT src) AS BIGINT) AS paths FROM hop2
WHERE dst IS NOT NULL AND dst <> '0000000000' AND dst NOT IN (SELECT asin FROM hop1 WHERE asin IS NOT NULL)
GROUP BY dst
