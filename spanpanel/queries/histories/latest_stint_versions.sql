-- The latest version of each booking.
-- uses: prepared_stints
SELECT unique_identifier, detention_facility_code, detention_book_in_date_time,
    detention_book_out_date_time, detention_release_reason,
    count(*) OVER booking AS versions,
    count(DISTINCT [detention_book_out_date_time]) OVER booking AS distinct_book_outs
FROM prepared_stints
WHERE detention_id IS NOT NULL
WINDOW booking AS (
    PARTITION BY unique_identifier, detention_facility_code, detention_book_in_date_time)
QUALIFY 1 = row_number() OVER (
    booking ORDER BY detention_book_out_date_time DESC NULLS FIRST, detention_release_reason)
