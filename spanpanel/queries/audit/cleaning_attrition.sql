-- The rows and persons that each rule removes.
-- uses: rows_per_rule
SELECT rule_number::INT AS rule_number,
    coalesce(sum(counts.rows_in), 0)::BIGINT AS rows_in,
    coalesce(sum(counts.rows_in - counts.rows_out), 0)::BIGINT AS rows_removed,
    coalesce(sum(counts.rows_out), 0)::BIGINT AS rows_out,
    count(unique_identifier) FILTER (counts.rows_out < counts.rows_in) AS persons_affected,
    count(unique_identifier) FILTER (counts.rows_out = 0) AS persons_lost
FROM generate_series(1, 14) rules(rule_number) LEFT JOIN rows_per_rule counts USING (rule_number)
GROUP BY rule_number
