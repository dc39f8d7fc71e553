-- Each release's bookings by their state before and after it.
-- uses: published_states
SELECT release_date,
    count(*) FILTER (present AND NOT was_present) AS inserted,
    count(*) FILTER (was_present AND NOT present) AS removed,
    count(*) FILTER (stays_on AND old_book_out IS NULL AND book_out IS NOT NULL) AS closed,
    count(*) FILTER (stays_on AND old_book_out IS NOT NULL AND book_out IS NULL) AS reopened,
    count(*) FILTER (stays_on AND old_book_out <> book_out) AS redated,
    count(*) - inserted - removed - closed - reopened - redated AS unchanged
FROM (SELECT *, was_present AND present AS stays_on FROM published_states)
WHERE release_date IS NOT NULL
GROUP BY release_date
