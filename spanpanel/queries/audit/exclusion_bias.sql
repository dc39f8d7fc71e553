-- The share of persons kept, by their most frequent raw attributes and their number of stays.
-- uses: prepared_stints, clean_stints
WITH answers AS (
    SELECT unique_identifier, dimension, answer, count(*) AS times
    FROM prepared_stints
        UNPIVOT INCLUDE NULLS (answer FOR dimension IN (gender, ethnicity, citizenship_country))
    GROUP BY ALL
), members AS (
    SELECT unique_identifier, dimension,
        coalesce(first(answer ORDER BY answer IS NULL, times DESC, answer), '(missing)')
            AS group_value
    FROM answers GROUP BY ALL
    UNION ALL
    SELECT unique_identifier, 'stays',
        ['0', '1', '2', '3+'][least(count(DISTINCT stay_book_in_date), 3) + 1]
    FROM prepared_stints GROUP BY unique_identifier
)
SELECT dimension, group_value, count(*) AS persons,
    count(kept.unique_identifier) AS persons_kept,
    persons_kept / persons AS kept_share
FROM members
LEFT JOIN (SELECT DISTINCT unique_identifier FROM clean_stints) kept USING (unique_identifier)
WHERE unique_identifier IS NOT NULL
GROUP BY dimension, group_value
