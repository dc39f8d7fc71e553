-- Ordered and clipped stints, as left after each of the rules 11 to 13.
-- uses: recounted_stays
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stay_id ORDER BY detention_book_in_date_time DESC, detention_id DESC
    )::INT AS rn
    FROM recounted_stays
), clipped AS (
    SELECT stint.* REPLACE (
        CASE WHEN stint.rn = 1 AND stint.stay_release_reason IS NOT NULL
             THEN stint.stay_release_reason ELSE stint.detention_release_reason
        END AS detention_release_reason,
        CASE WHEN stint.detention_book_out_date_time IS NOT NULL
             THEN least(stint.detention_book_out_date_time, later.detention_book_in_date_time)
        END AS detention_book_out_date_time,
        CASE WHEN stint.detention_book_out_date IS NOT NULL
             THEN least(stint.detention_book_out_date, later.detention_book_in_date)
        END AS detention_book_out_date),
        later.detention_book_in_date_time AS next_book_in_date_time,
        later.detention_book_in_date AS next_book_in_date
    FROM ranked stint
    LEFT JOIN ranked later ON later.stay_id = stint.stay_id AND later.rn = stint.rn - 1
), after_11 AS (
    SELECT * FROM clipped WHERE stay_id NOT IN (
        SELECT stay_id FROM clipped WHERE rn > 1 AND detention_book_out_date_time IS NULL)
), after_12 AS (
    SELECT * FROM after_11 WHERE unique_identifier NOT IN (
        SELECT unique_identifier FROM after_11
        WHERE detention_book_out_date_time IS NULL AND stay_number < total_num_stays)
), after_13 AS (
    SELECT * FROM after_12 WHERE unique_identifier NOT IN (
        SELECT unique_identifier FROM after_12 stint JOIN after_12 later USING (unique_identifier)
        WHERE (later.detention_book_in_date_time, later.detention_id)
                > (stint.detention_book_in_date_time, stint.detention_id)
            AND later.detention_book_in_date_time < stint.detention_book_out_date_time)
)
SELECT 11 AS rule_number, * FROM after_11
UNION ALL SELECT 12, * FROM after_12
UNION ALL SELECT 13, * FROM after_13
