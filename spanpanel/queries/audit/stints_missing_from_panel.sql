-- Per facility, the clean stints that have no panel row.
-- uses: clean_stints, daily_panel
SELECT detention_facility_code, count(*) AS stints, count(kind) AS missing,
    count(*) FILTER (kind = 'open') AS missing_open,
    count(*) FILTER (kind = 'negative') AS missing_negative,
    count(*) FILTER (kind = 'same_day') AS missing_same_day,
    count(*) FILTER (kind = 'other') AS missing_other,
    missing / stints AS missing_share
FROM (
    SELECT detention_facility_code,
        CASE WHEN detention_id IN (SELECT detention_id FROM daily_panel) THEN NULL
             WHEN detention_book_out_date_time IS NULL THEN 'open'
             WHEN detention_book_out_date_time < detention_book_in_date_time THEN 'negative'
             WHEN detention_book_out_date = detention_book_in_date THEN 'same_day'
             ELSE 'other' END AS kind
    FROM clean_stints)
GROUP BY detention_facility_code
