-- Merged stints, with their counts and flags worked out again if that correction is on.
-- uses: merged_stays
WITH stays AS (
    SELECT DISTINCT ON (unique_identifier, stay_number)
        unique_identifier, stay_number, stay_release_reason AS outcome
    FROM merged_stays
    ORDER BY unique_identifier, stay_number, detention_book_in_date_time, detention_id
), fresh AS (
    SELECT unique_identifier, stay.stay_number, max(other.stay_number) AS total,
        CASE WHEN NOT $unknown_is_not_removed
                AND bool_or(other.stay_number = stay.stay_number - 1 AND other.outcome IS NULL)
             THEN NULL
             ELSE bool_or(other.stay_number < stay.stay_number
                AND other.outcome IS NOT DISTINCT FROM 'Removed')
        END AS removed
    FROM stays stay JOIN stays other USING (unique_identifier)
    GROUP BY unique_identifier, stay.stay_number
)
SELECT * FROM merged_stays WHERE NOT $recount_merged_stays
UNION ALL
SELECT stint.* REPLACE (
    stay_number = 1 AS first_stay, removed AS previously_removed, total AS total_num_stays)
FROM merged_stays stint JOIN fresh USING (unique_identifier, stay_number)
WHERE $recount_merged_stays
