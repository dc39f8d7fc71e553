-- The rows that each person loses to each rule.
-- uses: rows_per_rule, clean_stints
SELECT unique_identifier, rule_number, rows_in - rows_out AS rows_removed,
    coalesce(unique_identifier IN (SELECT unique_identifier FROM clean_stints), false)
        AS person_kept
FROM rows_per_rule
WHERE rows_out < rows_in
