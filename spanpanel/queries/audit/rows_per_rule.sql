-- How many rows of each person reach each rule, and how many pass it.
-- uses: screening_survivors, numbering_survivors, sequencing_survivors, clean_stints
WITH remaining AS (
    SELECT rule_number, unique_identifier, count(*) AS row_count
    FROM (
        SELECT 0 AS rule_number, unique_identifier FROM prepared_stints
        UNION ALL SELECT rule_number, unique_identifier FROM screening_survivors
        UNION ALL SELECT rule_number, unique_identifier FROM numbering_survivors
        UNION ALL SELECT rule_number, unique_identifier FROM sequencing_survivors
        UNION ALL SELECT 14, unique_identifier FROM clean_stints)
    GROUP BY ALL
)
SELECT arrived.unique_identifier, arrived.rule_number + 1 AS rule_number,
    arrived.row_count AS rows_in, coalesce(passed.row_count, 0) AS rows_out
FROM remaining arrived
LEFT JOIN remaining passed
    ON passed.unique_identifier = arrived.unique_identifier
    AND passed.rule_number = arrived.rule_number + 1
WHERE arrived.rule_number < 14
