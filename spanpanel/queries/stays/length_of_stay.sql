-- Quantiles picked from the sorted lengths of each month's and reason's stays.
-- uses: clean_stays
SELECT release_month, reason AS stay_release_reason, len(days) AS stays,
    list_avg(days) AS mean_days, days[(len(days) + 1) // 2] AS median_days,
    days[(len(days) * 9 + 9) // 10] AS p90_days, days[-1] AS max_days
FROM (
    SELECT date_trunc('month', ended_on)::DATE AS release_month, reason,
        list_sort(list((ended_on - began + 1)::INT)) AS days
    FROM clean_stays WHERE ended_on >= began GROUP BY ALL)
