-- Sequenced stints that pass rule 14, with reconciled attributes and facility details.
-- uses: sequenced_stints, facility_directory, charge_crosswalk, religion_crosswalk
WITH persons AS (
    SELECT unique_identifier,
        arg_max(ethnicity, (detention_book_in_date_time, detention_id)) AS ethnicity,
        arg_max(gender, (detention_book_in_date_time, detention_id)) AS gender
    FROM sequenced_stints
    GROUP BY unique_identifier
    HAVING count(DISTINCT [birth_year]) = 1
), stays AS (
    SELECT stay_id,
        arg_max(nullif(marital_status, 'Unknown'), (detention_book_in_date_time, detention_id))
            AS marital_status
    FROM sequenced_stints GROUP BY stay_id
)
SELECT
    stint.*
        EXCLUDE (previously_removed, total_num_stays, rn, next_book_in_date_time, next_book_in_date)
        REPLACE (
            if($keep_charge_codes, charge.cleaned_corrected, charge.cleaned) AS final_charge,
            persons.ethnicity AS ethnicity,
            if($reconcile_gender, persons.gender, stint.gender) AS gender,
            stays.marital_status AS marital_status,
            if($whole_word_unknowns, answer.cleaned_corrected, answer.cleaned) AS religion,
            coalesce(final_order_yes_no = 'YES', false) AS final_order_yes_no),
    latitude, longitude, city, state, type_detailed, type_grouped,
    previously_removed, rn, next_book_in_date_time, next_book_in_date
FROM sequenced_stints stint
JOIN persons USING (unique_identifier)
JOIN stays USING (stay_id)
LEFT JOIN charge_crosswalk charge USING (final_charge)
LEFT JOIN religion_crosswalk answer USING (religion)
LEFT JOIN facility_directory USING (detention_facility_code)
