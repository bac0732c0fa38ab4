-- Review text length in characters per star rating.
SELECT overall AS rating, CAST(count(*) AS BIGINT) AS reviews, avg(length(reviewText)) AS avg_chars,
       CAST(max(length(reviewText)) AS INTEGER) AS max_chars,
       CAST(count(*) FILTER (WHERE regexp_full_match(reviewText, '[\s\x0B]*')) AS BIGINT) AS empty_texts
FROM book_reviews WHERE reviewText IS NOT NULL AND overall IS NOT NULL
GROUP BY overall
