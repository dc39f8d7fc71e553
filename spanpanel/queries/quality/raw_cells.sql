-- Every value of the extract as text, with what kind of value it is.
SELECT book_in_month, column_name, column_type = 'VARCHAR' AS is_text, cell,
    CASE WHEN cell IS NULL OR cell = '' THEN 'missing'
         WHEN contains(lower(cell), '(b)') OR regexp_matches(cell, '[bB]\([0-9]\)') THEN 'redacted'
         ELSE 'usable' END AS kind
FROM (
    SELECT date_trunc('month', raw.detention_book_in_date_time)::DATE AS book_in_month,
        COLUMNS(*)::VARCHAR
    FROM raw_stints raw
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (book_in_month))))
JOIN (DESCRIBE raw_stints) USING (column_name)
