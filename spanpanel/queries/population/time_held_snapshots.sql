-- The panel's month-end rows by facility type and days held.
-- uses: daily_panel, clean_stints
SELECT snapshot_date, type_grouped, count(*) AS held,
    count(*) FILTER (days <= 30) AS up_to_30,
    count(*) FILTER (days BETWEEN 31 AND 90) AS up_to_90,
    count(*) FILTER (days BETWEEN 91 AND 180) AS up_to_180,
    count(*) FILTER (days BETWEEN 181 AND 365) AS up_to_365,
    count(*) FILTER (days > 365) AS over_365,
    avg(days) AS mean_days, max(days)::INT AS max_days
FROM (
    SELECT detention_date AS snapshot_date,
        coalesce(nullif(daily_panel.type_grouped, ''), '(missing)') AS type_grouped,
        greatest(1, detention_date - stay_book_in_date + 1) AS days
    FROM daily_panel JOIN clean_stints USING (detention_id)
    WHERE detention_date = last_day(detention_date))
GROUP BY ALL
