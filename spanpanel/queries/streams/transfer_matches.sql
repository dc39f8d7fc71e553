-- Each transfer out with the person's first arrival elsewhere within 48 hours.
-- uses: prepared_stints, recorded_stints
WITH departures AS (
    SELECT DISTINCT unique_identifier, detention_facility_code AS from_facility,
        detention_book_out_date_time AS departed_at
    FROM prepared_stints
    WHERE detention_release_reason = 'Transferred'
        AND unique_identifier IS NOT NULL AND from_facility IS NOT NULL AND departed_at IS NOT NULL
)
SELECT departures.*, facility AS to_facility, book_in AS arrived_at,
    date_diff('minute', departed_at, book_in) AS transit_minutes
FROM departures LEFT JOIN recorded_stints
    ON person = unique_identifier AND facility <> from_facility
    AND book_in BETWEEN departed_at AND departed_at + INTERVAL 48 HOURS
QUALIFY 1 = row_number() OVER (
    PARTITION BY unique_identifier, from_facility, departed_at ORDER BY book_in, facility)
