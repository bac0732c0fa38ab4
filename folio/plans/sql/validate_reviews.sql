-- Review rows breaking each quality rule; repeat is rows minus distinct rows.
WITH r AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                 THEN try_strptime(reviewTime, '%m %d, %Y') END AS DATE) AS d
  FROM book_reviews
), c AS (
  SELECT
    count(*) FILTER (WHERE reviewerID IS NULL) AS null_reviewer,
    count(*) FILTER (WHERE overall IS NULL OR overall < 1 OR overall > 5) AS bad_rating,
    count(*) FILTER (WHERE d IS NULL) AS bad_review_time,
    count(*) FILTER (WHERE d IS NOT NULL AND unixReviewTime IS NOT NULL
                     AND DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) <> d) AS time_mismatch,
    count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM book_meta)) AS orphan,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT asin, reviewerID, overall, reviewTime, unixReviewTime, verified,
                                       list_sort(map_entries(style)), reviewerName, summary, reviewText FROM book_reviews)) AS repeat_
  FROM r
)
SELECT 'null_reviewer' AS rule, CAST(null_reviewer AS BIGINT) AS row_count FROM c
UNION ALL SELECT 'bad_rating', CAST(bad_rating AS BIGINT) FROM c
UNION ALL SELECT 'bad_review_time', CAST(bad_review_time AS BIGINT) FROM c
UNION ALL SELECT 'time_mismatch', CAST(time_mismatch AS BIGINT) FROM c
UNION ALL SELECT 'orphan', CAST(orphan AS BIGINT) FROM c
UNION ALL SELECT 'repeat', CAST(repeat_ AS BIGINT) FROM c
