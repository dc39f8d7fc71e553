-- Each booking once, under short names, beside the latest book-out of all.
-- uses: latest_stint_versions
SELECT unique_identifier AS person, detention_facility_code AS facility,
    detention_book_in_date_time AS book_in, detention_book_out_date_time AS book_out,
    detention_release_reason AS reason,
    max(detention_book_out_date_time) OVER () AS latest_book_out
FROM latest_stint_versions
