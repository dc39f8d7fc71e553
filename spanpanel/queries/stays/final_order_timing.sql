-- When the final order of each stay that has one came.
-- uses: clean_stays
SELECT stay_id, unique_identifier, order_date,
    CASE WHEN order_date IS NULL THEN 'undated' WHEN order_date < began THEN 'before'
         WHEN order_date > ended_on THEN 'after' ELSE 'during' END AS timing,
    CASE WHEN order_date IS NOT NULL AND coalesce(ended_on, last_date) IS NOT NULL
         THEN greatest(0, coalesce(ended_on, last_date) - greatest(order_date, began))::INT
    END AS days_after_order
FROM clean_stays
WHERE final_order
