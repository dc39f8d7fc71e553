-- Recorded stays that end after the next one starts.
-- uses: prepared_stints
SELECT *,
    lead(stay_book_in_date_time) OVER person AS next_stay_start,
    lead(stay_book_out_date_time) OVER person AS next_stay_end,
    date_diff('minute', next_stay_start, stay_book_out_date_time) AS overlap_minutes,
    next_stay_start::DATE = stay_book_in_date_time::DATE AS same_start_date
FROM (
    SELECT DISTINCT unique_identifier, stay_book_in_date_time, stay_book_out_date_time
    FROM prepared_stints WHERE stay_id IS NOT NULL)
WINDOW person AS (
    PARTITION BY unique_identifier ORDER BY stay_book_in_date_time, stay_book_out_date_time)
QUALIFY overlap_minutes > 0
