-- One row per clean stay with its route and distance.
-- uses: clean_stints
WITH legs AS (
    SELECT here.*,
        2 * 6371 * asin(sqrt(
            sin(radians(there.latitude - here.latitude) / 2) ** 2
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
                * sin(radians(there.longitude - here.longitude) / 2) ** 2)) AS km
    FROM clean_stints here
    LEFT JOIN clean_stints there ON there.stay_id = here.stay_id AND there.rn = here.rn - 1
)
SELECT stay_id, unique_identifier, stay_number, stay_book_in_date_time, stay_book_out_date_time,
    stay_release_reason, (stay_book_out_date - stay_book_in_date + 1)::INT AS stay_days,
    count(*) AS stints, count(DISTINCT detention_facility_code) AS facilities,
    arg_max(detention_facility_code, rn) AS first_facility,
    arg_min(detention_facility_code, rn) AS last_facility,
    string_agg(detention_facility_code, '>' ORDER BY rn DESC) AS route,
    coalesce(sum(km), 0) AS total_km, count(*) - 1 - count(km) AS unknown_legs
FROM legs
GROUP BY ALL
