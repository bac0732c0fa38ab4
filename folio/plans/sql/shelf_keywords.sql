-- Words typical of the reviews on each top-level shelf.
WITH shelves AS (
  SELECT DISTINCT asin, replace(category[2], '&amp;', '&') AS shelf FROM book_meta WHERE category[2] IS NOT NULL
), told AS (
  SELECT row_number() OVER () AS id, asin, reviewText FROM book_reviews
  WHERE reviewText IS NOT NULL AND asin IN (SELECT asin FROM shelves)
), words AS (
  SELECT DISTINCT id, asin, lower(word) AS word
  FROM (SELECT id, asin, unnest(regexp_extract_all(reviewText, '\p{L}+')) AS word FROM told)
), total AS (
  SELECT word, count(*) AS n FROM words GROUP BY word
), size AS (
  SELECT shelf, count(*) AS n FROM told JOIN shelves USING (asin) GROUP BY shelf
), counted AS (
  SELECT shelf, word, count(*) AS n FROM words JOIN shelves USING (asin) GROUP BY shelf, word
), ranked AS (
  SELECT shelf, word, c.n, c.n / t.n AS share,
         row_number() OVER (PARTITION BY shelf ORDER BY c.n / t.n DESC, c.n DESC, word) AS rank
  FROM counted c JOIN total t USING (word) JOIN size s USING (shelf)
  WHERE c.n * 100 >= s.n
)
SELECT shelf, CAST(rank AS INTEGER) AS rank, word, n AS review_count, share FROM ranked WHERE rank <= 20
