-- Rows and persons per fault.
-- uses: prepared_stints
WITH tested AS (
    SELECT unique_identifier,
        unique_identifier IS NULL AS no_person,
        detention_facility_code IS NULL AS no_facility,
        detention_book_in_date_time IS NULL AS no_book_in,
        stay_book_in_date_time IS NULL AS no_stay_start,
        detention_facility_code IS NOT NULL AND NOT EXISTS (
            FROM facility_list listed
            WHERE listed.detention_facility_code = stint.detention_facility_code
        ) AS unlisted_facility,
        detention_book_out_date_time = detention_book_in_date_time AS zero_length,
        detention_book_out_date_time < detention_book_in_date_time AS negative_length,
        detention_book_in_date_time < stay_book_in_date_time AS before_stay,
        detention_book_out_date_time > stay_book_out_date_time AS after_stay,
        stay_book_out_date IS DISTINCT FROM stay_book_out_date_time::DATE AS end_date_mismatch
    FROM prepared_stints stint
), judged AS (
    SELECT *, NOT "any" AS "none"
    FROM (SELECT *, greatest(*COLUMNS(* EXCLUDE (unique_identifier))) AS "any" FROM tested)
    UNION ALL BY NAME SELECT NULL AS unique_identifier
)
SELECT fault, count(*) FILTER (found) AS row_count,
    count(DISTINCT unique_identifier) FILTER (found) AS persons
FROM judged UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE (unique_identifier))))
GROUP BY fault
