-- The panel's transfers by origin and destination.
-- uses: stint_day_ranges, facility_directory
WITH pairs AS (
    SELECT detention_facility_code AS from_facility, next_detention_facility_code AS to_facility,
        distance_km, count(*) AS transfers, count(DISTINCT unique_identifier) AS persons
    FROM stint_day_ranges WHERE from_facility <> to_facility GROUP BY ALL
)
SELECT from_facility, to_facility, here.state AS from_state, there.state AS to_state, transfers,
    persons, distance_km, distance_km * transfers AS total_km,
    transfers / sum(transfers) OVER (PARTITION BY from_facility) AS origin_share
FROM pairs
LEFT JOIN facility_directory here ON here.detention_facility_code = from_facility
LEFT JOIN facility_directory there ON there.detention_facility_code = to_facility
