-- Stints with numbered stays and repaired reasons, as left after rules 9 and 10.
-- uses: screened_stints
WITH closing AS (
    SELECT DISTINCT ON (stay_id) stay_id, detention_release_reason AS reason
    FROM screened_stints
    WHERE NOT $search_stay_for_reason OR detention_release_reason <> 'Transferred'
    ORDER BY stay_id, detention_book_in_date_time DESC, detention_id DESC
), repaired AS (
    SELECT stint.* REPLACE (
        CASE WHEN coalesce(stay_release_reason, 'Transferred') = 'Transferred'
                AND closing.reason <> 'Transferred'
             THEN closing.reason ELSE stay_release_reason END AS stay_release_reason)
    FROM screened_stints stint LEFT JOIN closing USING (stay_id)
), stays AS (
    SELECT *,
        row_number() OVER (PARTITION BY unique_identifier ORDER BY began)::INT AS stay_number,
        count(*) OVER (PARTITION BY unique_identifier)::INT AS total_num_stays
    FROM (
        SELECT DISTINCT ON (stay_id)
            stay_id, unique_identifier, stay_book_in_date AS began, stay_release_reason AS outcome
        FROM repaired ORDER BY stay_id, detention_book_in_date_time, detention_id)
), flagged AS (
    SELECT stay.stay_id, stay.stay_number, stay.stay_number = 1 AS first_stay,
        CASE WHEN NOT $unknown_is_not_removed
                AND bool_or(earlier.stay_number = stay.stay_number - 1 AND earlier.outcome IS NULL)
             THEN NULL ELSE coalesce(bool_or(earlier.outcome = 'Removed'), false)
        END AS previously_removed,
        stay.total_num_stays
    FROM stays stay LEFT JOIN stays earlier
        ON earlier.unique_identifier = stay.unique_identifier AND earlier.began < stay.began
    GROUP BY stay.stay_id, stay.stay_number, stay.total_num_stays
), after_9 AS (
    SELECT * FROM repaired JOIN flagged USING (stay_id) WHERE unique_identifier NOT IN (
        SELECT unique_identifier FROM repaired WHERE stay_book_out_date IS NULL
        GROUP BY unique_identifier HAVING count(DISTINCT stay_id) > 1)
), after_10 AS (
    SELECT * FROM after_9 WHERE unique_identifier NOT IN (
        SELECT unique_identifier FROM after_9 WHERE stay_release_reason = 'Transferred'
        GROUP BY unique_identifier HAVING count(DISTINCT stay_id) > 1)
)
SELECT 9 AS rule_number, * FROM after_9
UNION ALL SELECT 10, * FROM after_10
