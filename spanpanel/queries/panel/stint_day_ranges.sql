-- The days that each clean stint owns, within a stated period or else the observed one.
-- uses: clean_stints
WITH closed AS (
    SELECT * REPLACE (
        coalesce(detention_book_out_date, $end, max(detention_book_out_date) OVER ())
            AS detention_book_out_date)
    FROM clean_stints
), owning AS (
    SELECT *,
        CASE WHEN detention_book_out_date = lead(detention_book_in_date) OVER (
                PARTITION BY unique_identifier ORDER BY detention_book_in_date_time, detention_id)
             THEN detention_book_out_date - 1 ELSE detention_book_out_date END AS owned_until
    FROM closed
    QUALIFY detention_book_in_date <= owned_until
), placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY stay_id ORDER BY rn DESC) AS place,
        greatest(detention_book_in_date, coalesce($start, min(detention_book_out_date) OVER ()))
            AS first_day,
        least(owned_until, $end) AS last_day
    FROM owning
)
SELECT here.detention_id, here.unique_identifier, here.stay_id, here.detention_facility_code,
    here.first_day, here.last_day, here.detention_book_out_date,
    here.stay_book_out_date IS NULL AS in_detention,
    there.detention_facility_code AS next_detention_facility_code,
    there.city AS next_city,
    there.state AS next_state,
    2 * 6371 * asin(sqrt(
        sin(radians(there.latitude - here.latitude) / 2) ** 2
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(there.longitude - here.longitude) / 2) ** 2)) AS distance_km
FROM placed here
LEFT JOIN placed there ON there.stay_id = here.stay_id AND there.place = here.place + 1
WHERE here.first_day <= here.last_day
