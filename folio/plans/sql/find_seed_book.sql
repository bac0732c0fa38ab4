-- Smallest asin among listings whose title contains '(Book 1)'.
SELECT min(asin) AS asin FROM book_meta WHERE contains(title, '(Book 1)') HAVING min(asin) IS NOT NULL
