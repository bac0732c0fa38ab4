-- Verified against unverified review counts and mean ratings per review year.
WITH r AS (
  SELECT verified, overall,
         CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y
  FROM book_reviews
)
SELECT y AS year,
       CAST(count(*) FILTER (WHERE verified) AS BIGINT) AS verified_count,
       CAST(count(*) FILTER (WHERE NOT verified) AS BIGINT) AS unverified_count,
       avg(overall) FILTER (WHERE verified) AS verified_avg,
       avg(overall) FILTER (WHERE NOT verified) AS unverified_avg,
       avg(overall) FILTER (WHERE verified) - avg(overall) FILTER (WHERE NOT verified) AS gap
FROM r WHERE y IS NOT NULL AND verified IS NOT NULL
GROUP BY y
