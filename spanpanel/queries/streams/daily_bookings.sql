-- Distinct book-ins and book-outs per facility and date.
-- uses: prepared_stints
WITH events AS (
    SELECT unique_identifier, detention_facility_code, detention_book_in_date_time AS happened,
        true AS arrived
    FROM prepared_stints
    UNION
    SELECT unique_identifier, detention_facility_code, detention_book_out_date_time, false
    FROM prepared_stints
)
SELECT detention_facility_code, happened::DATE AS activity_date,
    count(*) FILTER (arrived) AS arrivals, count(*) FILTER (NOT arrived) AS departures
FROM events
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
