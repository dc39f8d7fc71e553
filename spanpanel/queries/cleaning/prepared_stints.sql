-- Raw rows with blanks as null, times to the minute, derived dates and hashed ids.
SELECT *,
    detention_book_in_date_time::DATE AS detention_book_in_date,
    detention_book_out_date_time::DATE AS detention_book_out_date,
    stay_book_in_date_time::DATE AS stay_book_in_date,
    sha256(unique_identifier || '_' || detention_facility_code || '_'
        || strftime(detention_book_in_date_time, '%Y-%m-%d %H:%M:%S.000')) AS detention_id,
    sha256(unique_identifier || '_' || strftime(stay_book_in_date_time, '%Y-%m-%d')) AS stay_id
FROM (
    SELECT
        nullif(unique_identifier, '') AS unique_identifier,
        nullif(detention_facility_code, '') AS detention_facility_code,
        date_trunc('minute', detention_book_in_date_time) AS detention_book_in_date_time,
        date_trunc('minute', detention_book_out_date_time) AS detention_book_out_date_time,
        date_trunc('minute', stay_book_in_date_time) AS stay_book_in_date_time,
        date_trunc('minute', stay_book_out_date_time) AS stay_book_out_date_time,
        stay_book_out_date,
        nullif(detention_release_reason, '') AS detention_release_reason,
        nullif(stay_release_reason, '') AS stay_release_reason,
        nullif(final_charge, '') AS final_charge,
        birth_year,
        nullif(ethnicity, '') AS ethnicity,
        nullif(gender, '') AS gender,
        nullif(marital_status, '') AS marital_status,
        nullif(religion, '') AS religion,
        nullif(final_order_yes_no, '') AS final_order_yes_no,
        nullif(msc_charge_code, '') AS msc_charge_code,
        nullif(citizenship_country, '') AS citizenship_country,
        final_order_date,
        nullif(case_note, '') AS case_note
    FROM raw_stints)
