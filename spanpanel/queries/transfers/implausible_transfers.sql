-- Consecutive stints of a stay that are further apart than 15 km per minute allows.
-- uses: screened_stints, clean_stints
SELECT here.detention_id, here.unique_identifier, here.detention_facility_code AS from_facility,
    there.detention_facility_code AS to_facility,
    2 * 6371 * asin(sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(there.longitude - here.longitude) / 2) ** 2)) AS distance_km,
    date_diff('minute', given.detention_book_out_date_time, there.detention_book_in_date_time)
        AS transit_minutes,
    CASE sign(transit_minutes) WHEN -1 THEN 'overlap' WHEN 0 THEN 'same_minute' ELSE 'too_fast' END
        AS finding
FROM clean_stints here
JOIN screened_stints given ON given.detention_id = here.detention_id
JOIN clean_stints there ON there.stay_id = here.stay_id AND there.rn = here.rn - 1
WHERE distance_km > 15 AND distance_km > 15 * (transit_minutes + 1)
