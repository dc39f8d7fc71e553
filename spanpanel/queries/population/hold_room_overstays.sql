-- Long stints in hold rooms, per facility and month.
-- uses: clean_stints
SELECT detention_facility_code, book_in_month, count(*) AS stints,
    count(*) FILTER (hours > 12) AS over_12_hours,
    count(*) FILTER (hours > 72) AS over_72_hours,
    max(hours) AS longest_hours,
    rank() OVER (PARTITION BY book_in_month ORDER BY over_12_hours DESC)::INT AS month_rank
FROM (
    SELECT detention_facility_code,
        date_trunc('month', detention_book_in_date)::DATE AS book_in_month,
        date_diff('minute', detention_book_in_date_time, detention_book_out_date_time) / 60 AS hours
    FROM clean_stints WHERE type_grouped = 'Hold Room' AND hours > 0)
GROUP BY detention_facility_code, book_in_month
