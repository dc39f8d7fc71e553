-- The persons whose latest remaining booking is open.
-- uses: recorded_stints, keyed_updates
WITH remaining AS (
    SELECT person, facility, book_in, book_out
    FROM recorded_stints ANTI JOIN keyed_updates USING (person, facility, book_in)
    UNION ALL
    SELECT person, facility, book_in, book_out FROM keyed_updates WHERE decides AND NOT withdrawn
)
SELECT person AS unique_identifier, facility AS detention_facility_code,
    book_in AS detention_book_in_date_time,
    count(*) FILTER (book_out IS NULL) OVER (PARTITION BY person) AS open_stints
FROM remaining
QUALIFY row_number() OVER (PARTITION BY person ORDER BY book_in DESC, facility) = 1
    AND book_out IS NULL
