-- Listings, priced listings and price range and mean per top-level shelf.
WITH p AS (
  SELECT replace(category[2], '&amp;', '&') AS shelf,
         CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price
  FROM book_meta
)
SELECT shelf, CAST(count(*) AS BIGINT) AS listings, CAST(count(price) AS BIGINT) AS priced,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM p WHERE shelf IS NOT NULL GROUP BY shelf
