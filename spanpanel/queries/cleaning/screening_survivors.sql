-- The rows that are left after each of the rules 1 to 8.
-- uses: prepared_stints
WITH after_1 AS (
    SELECT * FROM prepared_stints WHERE unique_identifier IS NOT NULL
), after_2 AS (
    SELECT * FROM after_1 WHERE unique_identifier NOT IN (
        SELECT unique_identifier
        FROM (SELECT DISTINCT unique_identifier, stay_book_in_date, stay_book_out_date_time
              FROM after_1)
        GROUP BY unique_identifier, stay_book_in_date HAVING count(*) > 1)
), after_3 AS (
    SELECT * FROM after_2 WHERE stay_id IS NOT NULL
), after_4 AS (
    SELECT * FROM after_3 WHERE stay_id NOT IN (
        SELECT stay_id FROM (SELECT DISTINCT stay_id, stay_book_out_date FROM after_3)
        GROUP BY stay_id HAVING count(*) > 1)
), periods AS (
    SELECT DISTINCT
        unique_identifier, stay_book_in_date_time AS began, stay_book_out_date_time AS ended
    FROM after_4
), after_5 AS (
    SELECT * FROM after_4 WHERE unique_identifier NOT IN (
        SELECT unique_identifier FROM periods one JOIN periods later USING (unique_identifier)
        WHERE later.began > one.began AND later.began < one.ended)
), after_6 AS (
    SELECT * FROM after_5 WHERE detention_id IS NOT NULL
), after_7 AS (
    SELECT * FROM after_6
    QUALIFY 1 = row_number() OVER (
        PARTITION BY detention_id
        ORDER BY detention_book_out_date_time DESC NULLS FIRST,
            stay_book_in_date_time, stay_book_out_date_time, stay_book_out_date,
            detention_release_reason, stay_release_reason, final_charge, birth_year, ethnicity,
            gender, marital_status, religion, final_order_yes_no, msc_charge_code,
            citizenship_country, final_order_date, case_note)
), after_8 AS (
    SELECT * FROM after_7
    WHERE detention_book_out_date_time IS DISTINCT FROM detention_book_in_date_time
)
SELECT 1 AS rule_number, * FROM after_1
UNION ALL SELECT 2, * FROM after_2
UNION ALL SELECT 3, * FROM after_3
UNION ALL SELECT 4, * FROM after_4
UNION ALL SELECT 5, * FROM after_5
UNION ALL SELECT 6, * FROM after_6
UNION ALL SELECT 7, * FROM after_7
UNION ALL SELECT 8, * FROM after_8
