-- Asins on more than one listing: listings, distinct versions, distinct non-null price texts.
WITH per AS (
  SELECT asin, count(*) AS listing_count, count(DISTINCT price) AS distinct_prices
  FROM book_meta GROUP BY asin HAVING count(*) > 1
), v AS (
  SELECT asin, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM book_meta) GROUP BY asin
)
SELECT per.asin, CAST(listing_count AS BIGINT) AS listing_count, CAST(distinct_versions AS BIGINT) AS distinct_versions,
       CAST(distinct_prices AS BIGINT) AS distinct_prices
FROM per JOIN v ON per.asin = v.asin
