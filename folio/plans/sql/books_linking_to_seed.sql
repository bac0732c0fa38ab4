-- Listings whose also-bought list names asin 0000000000.
SELECT asin, title FROM book_meta WHERE list_contains(also_buy, '0000000000')
