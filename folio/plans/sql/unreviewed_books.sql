-- Catalog asins without any review, with their listing count.
SELECT asin, CAST(count(*) AS BIGINT) AS listing_count FROM book_meta
WHERE asin NOT IN (SELECT asin FROM book_reviews) GROUP BY asin
