-- Each clean stint's values beside those that it had after screening.
-- uses: screened_stints, clean_stints
WITH cells AS (
    SELECT stage, detention_id, column_name, cell
    FROM (
        SELECT 'screened' AS stage, COLUMNS(*)::VARCHAR FROM screened_stints
        UNION ALL BY NAME
        SELECT 'clean' AS stage, COLUMNS(*)::VARCHAR FROM (
            SELECT * REPLACE (if(final_order_yes_no, 'YES', 'NO') AS final_order_yes_no)
            FROM clean_stints)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        detention_book_out_date_time, stay_book_in_date_time, stay_book_out_date_time,
        stay_book_out_date, detention_release_reason, stay_release_reason, ethnicity, gender,
        marital_status, final_charge, religion, final_order_yes_no))
)
SELECT column_name,
    count(*) FILTER (given.cell IS NOT DISTINCT FROM kept.cell) AS unchanged,
    count(kept.cell) FILTER (given.cell IS NULL) AS filled,
    count(given.cell) FILTER (kept.cell IS NULL) AS erased,
    count(*) FILTER (given.cell <> kept.cell) AS replaced
FROM cells given JOIN cells kept USING (detention_id, column_name)
WHERE given.stage = 'screened' AND kept.stage = 'clean'
GROUP BY column_name
