-- Runs of days with at least twice, and three more than, the mean of the 28 days before.
-- uses: facility_daily_census
WITH surging AS (
    SELECT today.detention_facility_code, today.detention_date AS day, today.persons,
        coalesce(sum(past.persons), 0) AS total
    FROM facility_daily_census today
    LEFT JOIN facility_daily_census past
        ON past.detention_facility_code = today.detention_facility_code
        AND past.detention_date BETWEEN today.detention_date - 28 AND today.detention_date - 1
    WHERE today.detention_date >= (SELECT min(detention_date) + 28 FROM facility_daily_census)
    GROUP BY ALL
    HAVING today.persons * 28 >= 2 * total AND (today.persons - 3) * 28 >= total
), runs AS (
    SELECT *,
        day - row_number() OVER (PARTITION BY detention_facility_code ORDER BY day)::INT AS run
    FROM surging
)
SELECT detention_facility_code, min(day) AS surge_start, max(day) AS surge_end,
    first(total ORDER BY day) / 28 AS baseline, max(persons) AS peak_population,
    first(day ORDER BY persons DESC, day) AS peak_date
FROM runs
GROUP BY detention_facility_code, run
