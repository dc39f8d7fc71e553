-- Stays with several starts, ends, end dates or reasons. A list makes null count as a value.
-- uses: prepared_stints
SELECT unique_identifier, stay_book_in_date, count(*) AS row_count,
    count(DISTINCT [stay_book_in_date_time]) AS starts,
    count(DISTINCT [stay_book_out_date_time]) AS ends,
    count(DISTINCT [stay_book_out_date]) AS end_dates,
    count(DISTINCT [stay_release_reason]) AS reasons
FROM prepared_stints
WHERE stay_id IS NOT NULL
GROUP BY ALL
HAVING starts + ends + end_dates + reasons > 4
