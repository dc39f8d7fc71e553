-- Observed stays after which some later stay begins within the horizon.
-- uses: clean_stays
WITH observed AS (
    SELECT reason, horizon_days, EXISTS (
        FROM clean_stays later
        WHERE later.unique_identifier = stay.unique_identifier
            AND later.stay_number > stay.stay_number
            AND later.began - stay.ended_on BETWEEN 0 AND horizon_days) AS rebooked
    FROM (SELECT *, unnest([30, 90, 365]) AS horizon_days FROM clean_stays) stay
    WHERE ended_on + horizon_days <= last_date
)
SELECT reason AS stay_release_reason, horizon_days, count(*) AS observed_stays,
    count(*) FILTER (rebooked) AS rebooked_stays, avg(rebooked::INT) AS rebooking_rate
FROM observed
GROUP BY ALL
