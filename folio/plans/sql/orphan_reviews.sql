-- Reviewed asins with no catalog listing, with their review rows.
SELECT asin, CAST(count(*) AS BIGINT) AS review_rows FROM book_reviews
WHERE asin NOT IN (SELECT asin FROM book_meta) GROUP BY asin
