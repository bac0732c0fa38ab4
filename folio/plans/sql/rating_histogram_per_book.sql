-- Rows at each star rating per reviewed book.
SELECT asin,
  CAST(count(*) FILTER (WHERE overall = 1.0) AS BIGINT) AS stars_1,
  CAST(count(*) FILTER (WHERE overall = 2.0) AS BIGINT) AS stars_2,
  CAST(count(*) FILTER (WHERE overall = 3.0) AS BIGINT) AS stars_3,
  CAST(count(*) FILTER (WHERE overall = 4.0) AS BIGINT) AS stars_4,
  CAST(count(*) FILTER (WHERE overall = 5.0) AS BIGINT) AS stars_5,
  CAST(count(*) FILTER (WHERE overall IS NULL OR overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS BIGINT) AS unrated
FROM book_reviews GROUP BY asin
