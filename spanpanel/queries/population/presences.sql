-- The stints that last at least a minute, open ones ending with the latest book-out.
-- uses: recorded_stints
SELECT person, facility, book_in AS began, coalesce(book_out, latest_book_out) AS ended
FROM recorded_stints
WHERE ended > began
