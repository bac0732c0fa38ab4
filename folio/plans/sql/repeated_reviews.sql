-- Groups of review rows equal in all ten columns that occur more than once.
SELECT asin, reviewerID, unixReviewTime, overall, CAST(count(*) AS BIGINT) AS copies
FROM book_reviews
GROUP BY asin, reviewerID, overall, reviewTime, unixReviewTime, verified, list_sort(map_entries(style)),
         reviewerName, summary, reviewText
HAVING count(*) > 1
