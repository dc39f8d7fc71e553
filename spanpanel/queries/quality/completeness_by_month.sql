-- How each text column is filled in each month of book-in.
-- uses: raw_cells
SELECT book_in_month, column_name, count(*) AS total_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'redacted') AS redacted_rows,
    count(DISTINCT cell) FILTER (kind = 'usable') AS distinct_usable,
    avg((kind = 'usable')::INT) AS usable_share
FROM raw_cells
WHERE is_text AND book_in_month IS NOT NULL
GROUP BY ALL
