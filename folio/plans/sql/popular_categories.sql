-- Reviews (rows with a reviewer id) per whole decoded category path.
SELECT '[' || array_to_string(list_transform(b.category, lambda x: replace(x, '&amp;', '&')), ', ') || ']' AS category,
       CAST(count(r.reviewerID) AS BIGINT) AS review_count
FROM book_reviews r JOIN book_meta b ON r.asin = b.asin
WHERE len(b.category) > 0
GROUP BY 1
