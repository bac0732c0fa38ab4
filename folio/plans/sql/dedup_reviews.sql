-- Review rows with exact repeats removed.
SELECT DISTINCT asin, reviewerID, overall, reviewTime, unixReviewTime, verified, style, reviewerName, summary, reviewText
FROM book_reviews
