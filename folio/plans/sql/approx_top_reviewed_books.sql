-- Books with at least half a percent of all review rows, with their exact row counts.
SELECT asin, CAST(count(*) AS DOUBLE) AS est_count FROM book_reviews GROUP BY asin
HAVING count(*) >= 0.005 * (SELECT count(*) FROM book_reviews)
