-- Book pairs sharing at least three distinct reviewers, with the Jaccard similarity of their reviewer sets.
WITH m AS (SELECT DISTINCT reviewerID, asin FROM book_reviews WHERE reviewerID IS NOT NULL),
n AS (SELECT asin, count(*) AS n FROM m GROUP BY asin),
c AS (
  SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS common
  FROM m a JOIN m b ON a.reviewerID = b.reviewerID AND a.asin < b.asin
  GROUP BY a.asin, b.asin HAVING count(*) >= 3
)
SELECT c.asin_a, c.asin_b, CAST(c.common AS BIGINT) AS common,
       c.common / (na.n + nb.n - c.common) AS jaccard
FROM c JOIN n na ON c.asin_a = na.asin JOIN n nb ON c.asin_b = nb.asin
