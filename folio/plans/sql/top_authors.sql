-- Raw brand texts of "Literature & Fiction" listings by rounded mean rating, then review rows.
SELECT b.brand AS author,
       CASE WHEN count(r.overall) > 0 THEN
         ((200 * CAST(sum(r.overall) AS BIGINT) + count(r.overall)) // (2 * count(r.overall))) / 100.0 END AS avg_rating,
       CAST(count(*) AS BIGINT) AS review_count
FROM book_reviews r JOIN book_meta b ON r.asin = b.asin
WHERE list_has_any(b.category, ['Literature & Fiction', 'Literature &amp; Fiction']) AND b.brand IS NOT NULL
GROUP BY b.brand
