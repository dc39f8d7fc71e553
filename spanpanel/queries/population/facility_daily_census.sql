-- Distinct persons per facility and panel day.
-- uses: daily_panel
SELECT detention_facility_code, detention_date, state, type_grouped,
    count(DISTINCT unique_identifier) AS persons,
    count(DISTINCT unique_identifier) FILTER (days_in_current_detention = 1) AS persons_first_day,
    count(DISTINCT unique_identifier) FILTER (final_order_yes_no) AS persons_final_order,
    count(DISTINCT unique_identifier) FILTER (previously_removed) AS persons_previously_removed
FROM daily_panel
GROUP BY ALL
