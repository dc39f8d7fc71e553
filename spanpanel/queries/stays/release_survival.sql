-- Kaplan-Meier curves with and without a final order.
-- uses: clean_stays
WITH followed AS (
    SELECT final_order, coalesce(ended_on <= last_date, false) AS is_over,
        (if(is_over, ended_on, last_date) - began)::INT AS days
    FROM clean_stays WHERE began BETWEEN first_date AND last_date AND days >= 0
), counts AS (
    SELECT final_order, duration_days, count(*) AS at_risk,
        count(*) FILTER (days = duration_days AND is_over) AS ended,
        count(*) FILTER (days = duration_days AND NOT is_over) AS censored
    FROM (SELECT DISTINCT final_order, days AS duration_days FROM followed)
    JOIN followed USING (final_order)
    WHERE days >= duration_days
    GROUP BY ALL
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY final_order ORDER BY duration_days) AS survival
FROM counts
