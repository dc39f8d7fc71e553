-- The update that counts for each booking in each release, and whether it is the last of all.
SELECT *, release_date = max(release_date) OVER (PARTITION BY person, facility, book_in) AS decides
FROM (
    SELECT DISTINCT ON (person, facility, book_in, release_date) *,
        unique_identifier AS person, detention_facility_code AS facility,
        date_trunc('minute', detention_book_in_date_time) AS book_in,
        date_trunc('minute', detention_book_out_date_time) AS book_out,
        nullif(detention_release_reason, '') AS reason
    FROM stint_updates
    WHERE person <> '' AND facility <> '' AND book_in IS NOT NULL
    ORDER BY update_id DESC)
