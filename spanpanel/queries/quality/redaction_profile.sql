-- Missing and redacted values per column, and the verdict on it.
-- uses: raw_cells
SELECT column_name, count(kind) AS total_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'redacted') AS redacted_rows,
    CASE WHEN regexp_matches(lower(column_name), 'bond|eid_') THEN 'drop_name'
         WHEN bool_and(is_text AND kind <> 'usable') THEN 'drop_redacted'
         ELSE 'keep' END AS verdict
FROM (DESCRIBE raw_stints) LEFT JOIN raw_cells USING (column_name)
GROUP BY column_name
