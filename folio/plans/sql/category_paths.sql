-- Distinct decoded category paths with depth and number of listings.
SELECT '[' || array_to_string(list_transform(category, lambda x: replace(x, '&amp;', '&')), ', ') || ']' AS category,
       CAST(min(len(category)) AS INTEGER) AS depth, CAST(count(*) AS BIGINT) AS listing_count
FROM book_meta WHERE len(category) > 0
GROUP BY 1
