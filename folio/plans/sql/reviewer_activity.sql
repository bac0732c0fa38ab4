-- Per reviewer id: rows, distinct books, mean rating, first and last review date.
WITH r AS (
  SELECT reviewerID, asin, overall,
         CAST(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
              THEN try_strptime(reviewTime, '%m %d, %Y') END AS DATE) AS d
  FROM book_reviews WHERE reviewerID IS NOT NULL
)
SELECT reviewerID AS reviewer_id, CAST(count(*) AS BIGINT) AS review_rows,
       CAST(count(DISTINCT asin) AS BIGINT) AS distinct_books, avg(overall) AS avg_rating,
       min(d) AS first_review, max(d) AS last_review
FROM r GROUP BY reviewerID
