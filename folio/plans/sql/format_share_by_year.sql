-- Share of each trimmed reading format among a year's reviews with a format.
WITH r AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
                        THEN try_strptime(reviewTime, '%m %d, %Y') END) AS INTEGER) AS y,
         regexp_replace(style['Format:'], '^\s+|\s+$', '', 'g') AS f
  FROM book_reviews
), c AS (
  SELECT y, f, count(*) AS n FROM r
  WHERE y IS NOT NULL AND f IS NOT NULL AND f <> '' AND f <> 'null' GROUP BY y, f
), t AS (SELECT y, sum(n) AS total FROM c GROUP BY y)
SELECT c.y AS year, c.f AS format, CAST(c.n AS BIGINT) AS review_count,
       ((20000 * c.n + t.total) // (2 * t.total)) / 100.0 AS pct
FROM c JOIN t ON c.y = t.y
