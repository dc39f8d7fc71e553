-- The last update of each booking, unless it is a withdrawal.
-- uses: keyed_updates
SELECT unique_identifier, detention_facility_code, book_in AS detention_book_in_date_time,
    update_id, release_date, book_out AS detention_book_out_date_time,
    date_trunc('minute', stay_book_out_date_time) AS stay_book_out_date_time,
    reason AS detention_release_reason, nullif(stay_release_reason, '') AS stay_release_reason
FROM keyed_updates
WHERE decides AND NOT withdrawn
