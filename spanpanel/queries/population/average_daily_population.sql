-- Panel rows per month at three levels.
-- uses: daily_panel
WITH leveled AS (
    SELECT date_trunc('month', detention_date)::DATE AS report_month, area_level,
        if(area_level = 'total', NULL, state) AS state,
        if(area_level = 'facility', detention_facility_code, NULL) AS detention_facility_code,
        unique_identifier, detention_date
    FROM (SELECT *, unnest(['facility', 'state', 'total']) AS area_level FROM daily_panel)
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY area_level, state, detention_facility_code, detention_date)
            AS population,
        least(last_day(report_month), max(detention_date) OVER ())
            - greatest(report_month, min(detention_date) OVER ()) + 1 AS dates
    FROM leveled
)
SELECT report_month, area_level, state, detention_facility_code, count(*) AS bed_days,
    count(DISTINCT unique_identifier) AS persons, count(*) / max(dates) AS average_population,
    max(population) AS peak_population
FROM counted
GROUP BY ALL
