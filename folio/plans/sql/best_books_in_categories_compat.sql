-- Best titles among reviewed books whose category list holds "Children's Books" exactly.
SELECT b.title,
       CAST(count(r.reviewerID) AS BIGINT) AS review_count,
       avg(r.overall) AS avg_rating
FROM book_reviews r
JOIN book_meta b ON r.asin = b.asin
WHERE list_contains(b.category, 'Children''s Books')
GROUP BY b.title
