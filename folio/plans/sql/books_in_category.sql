-- Listings carrying "Literature & Fiction" in any spelling, repeats kept.
SELECT asin, title, category FROM book_meta
WHERE list_has_any(category, ['Literature & Fiction', 'Literature &amp; Fiction'])
