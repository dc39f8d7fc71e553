-- The periods in which a booking is present with one book-out and reason.
-- uses: published_states
WITH changes AS (
    SELECT *, lead(release_date) OVER (
        PARTITION BY person, facility, book_in ORDER BY release_date NULLS FIRST) AS valid_to
    FROM published_states
    WHERE present <> was_present OR book_out IS DISTINCT FROM old_book_out
        OR reason IS DISTINCT FROM old_reason
)
SELECT person AS unique_identifier, facility AS detention_facility_code,
    book_in AS detention_book_in_date_time,
    row_number() OVER (
        PARTITION BY person, facility, book_in ORDER BY release_date NULLS FIRST)::INT AS version,
    book_out AS detention_book_out_date_time, reason AS detention_release_reason,
    release_date AS valid_from, valid_to
FROM changes
WHERE present
