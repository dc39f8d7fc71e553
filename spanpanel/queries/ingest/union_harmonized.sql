-- Both extracts in common types. Text is a time only if writing that time gives the text again.
SELECT 'raw_stints' AS source_table, * REPLACE (birth_year::VARCHAR AS birth_year)
FROM raw_stints
UNION ALL
SELECT 'retyped_stints', * EXCLUDE (book_out, end_date) REPLACE (
    CASE WHEN detention_book_out_date_time IN (strftime(book_out, '%Y-%m-%d'),
                                               strftime(book_out, '%Y-%m-%d %H:%M:%S'))
         THEN book_out END AS detention_book_out_date_time,
    CASE WHEN stay_book_out_date IN (strftime(end_date, '%Y-%m-%d'),
                                     strftime(end_date, '%Y-%m-%d %H:%M:%S'))
         THEN end_date::DATE END AS stay_book_out_date,
    stay_book_out_date_time::TIMESTAMP AS stay_book_out_date_time,
    msc_charge_code::VARCHAR AS msc_charge_code,
    bond_amount::DOUBLE AS bond_amount)
FROM (
    SELECT *,
        try_cast(detention_book_out_date_time AS TIMESTAMP) AS book_out,
        try_cast(stay_book_out_date AS TIMESTAMP) AS end_date
    FROM retyped_stints)
