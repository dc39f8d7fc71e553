-- Each clean stay once, beside the earliest and latest book-out date of all stints.
-- uses: clean_stints
SELECT stay_id, unique_identifier, stay_number, stay_book_in_date AS began,
    stay_book_out_date AS ended_on, coalesce(stay_release_reason, '(missing)') AS reason,
    bool_or(final_order_yes_no) AS final_order,
    min(final_order_date) FILTER (final_order_yes_no) AS order_date,
    (SELECT min(detention_book_out_date) FROM clean_stints) AS first_date,
    (SELECT max(detention_book_out_date) FROM clean_stints) AS last_date
FROM clean_stints
GROUP BY stay_id, unique_identifier, stay_number, began, ended_on, reason
