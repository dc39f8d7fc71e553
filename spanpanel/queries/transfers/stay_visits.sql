-- The bookings that open a stay or change its facility, with the facility before.
-- uses: prepared_stints
SELECT *,
    lag(facility) OVER (PARTITION BY person, stay_book_in_date ORDER BY book_in, facility) AS origin
FROM (
    SELECT DISTINCT unique_identifier AS person, stay_book_in_date,
        detention_facility_code AS facility, detention_book_in_date_time AS book_in
    FROM prepared_stints WHERE stay_id IS NOT NULL AND detention_id IS NOT NULL)
QUALIFY origin IS DISTINCT FROM facility
