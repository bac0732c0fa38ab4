-- Typed review rows: renamed ids, date and year from 'MM d, yyyy' text, trimmed format.
SELECT asin, reviewerID AS reviewer_id, overall AS rating,
       CAST(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                 THEN try_strptime(reviewTime, '%m %d, %Y') END AS DATE) AS review_date,
       CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                      THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS review_year,
       CASE WHEN regexp_replace(style['Format:'], '^\s+|\s+$', '', 'g') IN ('', 'null') THEN NULL
            ELSE regexp_replace(style['Format:'], '^\s+|\s+$', '', 'g') END AS format,
       verified, unixReviewTime AS unix_review_time
FROM book_reviews
