-- Each day's persons, compared one by one with those of the day before.
-- uses: daily_panel
WITH today AS (
    SELECT unique_identifier, detention_date, list(detention_facility_code) AS places
    FROM daily_panel GROUP BY ALL
), yesterday AS (
    SELECT unique_identifier, detention_date + 1 AS detention_date, places AS old_places FROM today
), calendar AS (
    SELECT unnest(generate_series(min(detention_date), max(detention_date), INTERVAL 1 DAY))::DATE
        AS detention_date
    FROM daily_panel
)
SELECT detention_date, count(places) AS persons,
    count(places) FILTER (old_places IS NULL) AS entered,
    count(old_places) FILTER (places IS NULL) AS exited,
    count(*) FILTER (NOT list_has_any(places, old_places)) AS moved,
    avg(count(places)) OVER (ORDER BY detention_date ROWS 6 PRECEDING) AS persons_7_day_mean
FROM calendar
LEFT JOIN (FROM today FULL JOIN yesterday USING (unique_identifier, detention_date))
    USING (detention_date)
GROUP BY detention_date
