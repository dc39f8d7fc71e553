-- Clean stays with stints of their own and stints that had another stay id after screening.
-- uses: screened_stints, clean_stints
WITH parts AS (
    SELECT DISTINCT kept.stay_id, kept.unique_identifier, given.stay_id AS given_id,
        given.stay_book_in_date, given.stay_book_out_date
    FROM clean_stints kept JOIN screened_stints given USING (detention_id)
)
SELECT stay_id, earlier.unique_identifier, earlier.stay_book_in_date,
    earlier.stay_book_out_date AS transferred_on, later.stay_book_in_date AS resumed_on,
    len(range(transferred_on + 1, resumed_on, INTERVAL 1 DAY))::INT AS gap_days
FROM parts earlier JOIN parts later USING (stay_id)
WHERE earlier.given_id <> stay_id AND later.given_id = stay_id
