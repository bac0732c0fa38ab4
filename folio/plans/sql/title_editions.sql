-- Title keys (decoded, spacing collapsed, lower case) shared by at least two asins.
WITH k AS (
  SELECT DISTINCT lower(trim(regexp_replace(replace(title, '&amp;', '&'), '\s+', ' ', 'g'))) AS title_key, asin
  FROM book_meta WHERE title IS NOT NULL
)
SELECT title_key, CAST(count(*) AS BIGINT) AS asin_count, list_sort(list(asin)) AS asins
FROM k GROUP BY title_key HAVING count(*) >= 2
