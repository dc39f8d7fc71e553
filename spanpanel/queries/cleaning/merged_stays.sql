-- Rows of a transferred stay join the next stay, which keeps its end and takes the earlier start.
-- uses: numbered_stays
WITH moved AS (
    SELECT stint.* REPLACE (
        coalesce(later.stay_id, stint.stay_id) AS stay_id,
        CASE WHEN stay_release_reason = 'Transferred' AND stint.stay_number = total_num_stays
             THEN NULL ELSE stay_release_reason END AS stay_release_reason)
    FROM numbered_stays stint
    LEFT JOIN (SELECT DISTINCT unique_identifier, stay_number, stay_id FROM numbered_stays) later
        ON later.unique_identifier = stint.unique_identifier
        AND later.stay_number
            = CASE WHEN stay_release_reason = 'Transferred' THEN stint.stay_number + 1 END
), starts AS (
    SELECT stay_id, min(stay_book_in_date_time) AS began, min(stay_book_in_date) AS began_on
    FROM moved GROUP BY stay_id
), endings AS (
    SELECT DISTINCT ON (stay_id) *
    FROM moved
    ORDER BY stay_id, stay_number DESC, detention_book_in_date_time DESC, detention_id DESC
)
SELECT moved.* REPLACE (
    began AS stay_book_in_date_time,
    began_on AS stay_book_in_date,
    endings.stay_book_out_date_time AS stay_book_out_date_time,
    endings.stay_book_out_date AS stay_book_out_date,
    endings.stay_release_reason AS stay_release_reason,
    dense_rank() OVER (PARTITION BY moved.unique_identifier ORDER BY began)::INT AS stay_number)
FROM moved JOIN starts USING (stay_id) JOIN endings USING (stay_id)
