-- One row per clean stint and day that it owns.
-- uses: stint_day_ranges, clean_stints
WITH days AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS detention_date
    FROM stint_day_ranges
)
SELECT days.unique_identifier, days.detention_facility_code, detention_release_reason,
    stay_release_reason, final_charge, birth_year, ethnicity, gender, marital_status, religion,
    final_order_yes_no, msc_charge_code, citizenship_country, final_order_date, case_note,
    days.detention_book_out_date, detention_id, days.stay_id, stay_number, first_stay, city, state,
    type_detailed, type_grouped, previously_removed, in_detention, next_detention_facility_code,
    next_city, next_state, distance_km, detention_date,
    row_number() OVER (PARTITION BY detention_id ORDER BY detention_date)::INT
        AS days_in_current_detention,
    row_number() OVER (
        PARTITION BY if($count_days_across_stay, days.stay_id, detention_id)
        ORDER BY detention_date)::INT AS days_in_current_stay,
    strftime(detention_date, '%Y%m%d')::INT AS date_id
FROM days JOIN clean_stints USING (detention_id)
