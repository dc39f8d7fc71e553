-- The raw rows with each updated booking replaced or withdrawn. Their panel is the refreshed one.
-- uses: keyed_updates
SELECT raw.*
FROM raw_stints raw ANTI JOIN keyed_updates
    ON person = raw.unique_identifier AND facility = raw.detention_facility_code
    AND book_in = date_trunc('minute', raw.detention_book_in_date_time)
UNION ALL BY NAME
SELECT * EXCLUDE (
    update_id, release_date, withdrawn, person, facility, book_in, book_out, reason, decides)
FROM keyed_updates
WHERE decides AND NOT withdrawn
