-- One row per booking: its last update unless that withdraws it, or else its best raw row.
-- uses: keyed_updates
WITH base AS (
    SELECT * REPLACE (
        date_trunc('minute', detention_book_in_date_time) AS detention_book_in_date_time)
    FROM (
        SELECT DISTINCT ON (unique_identifier, detention_facility_code,
            date_trunc('minute', detention_book_in_date_time)) *
        FROM raw_stints
        WHERE unique_identifier <> '' AND detention_facility_code <> ''
            AND detention_book_in_date_time IS NOT NULL
        ORDER BY detention_book_out_date_time DESC NULLS FIRST, COLUMNS(*) NULLS LAST)
)
SELECT *, NULL::BIGINT AS update_id
FROM base ANTI JOIN keyed_updates
    ON person = base.unique_identifier AND facility = base.detention_facility_code
    AND book_in = base.detention_book_in_date_time
UNION ALL BY NAME
SELECT * EXCLUDE (release_date, withdrawn, person, facility, book_in, book_out, reason, decides)
    REPLACE (book_in AS detention_book_in_date_time)
FROM keyed_updates
WHERE decides AND NOT withdrawn
