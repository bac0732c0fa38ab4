-- Titles of books whose also_buy list names the seed (smallest asin with '(Book 1)' in its title), by their reviews.
WITH seed AS (
  SELECT min(asin) AS asin FROM book_meta WHERE contains(title, '(Book 1)')
), cand AS (
  SELECT b.asin, b.title FROM book_meta b, seed s WHERE list_contains(b.also_buy, s.asin)
)
SELECT c.title, CAST(count(r.reviewerID) AS BIGINT) AS review_count, avg(r.overall) AS avg_rating
FROM cand c LEFT JOIN book_reviews r ON c.asin = r.asin
GROUP BY c.title
