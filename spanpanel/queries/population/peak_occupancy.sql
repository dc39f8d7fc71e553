-- The stints present in each stretch between two arrivals or departures.
-- uses: presences
WITH stretches AS (
    SELECT facility, since,
        date_diff('minute', since, lead(since) OVER (PARTITION BY facility ORDER BY since))
            AS minutes
    FROM (
        SELECT facility, began AS since FROM presences UNION SELECT facility, ended FROM presences)
), levels AS (
    SELECT facility, since, minutes, count(*) AS present,
        max(count(*)) OVER (PARTITION BY facility) AS peak
    FROM stretches JOIN presences USING (facility)
    WHERE began <= since AND since < ended
    GROUP BY facility, since, minutes
)
SELECT facility AS detention_facility_code, peak AS peak_occupancy,
    min(since) FILTER (present = peak) AS peak_at,
    (sum(minutes) FILTER (present = peak))::BIGINT AS minutes_at_peak,
    sum(minutes)::BIGINT AS minutes_occupied
FROM levels
GROUP BY ALL
