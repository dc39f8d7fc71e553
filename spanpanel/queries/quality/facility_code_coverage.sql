-- Every facility code of either table with its use and status.
WITH mentions AS (
    SELECT detention_facility_code, true AS booked, nullif(unique_identifier, '') AS person
    FROM raw_stints
    UNION ALL BY NAME
    SELECT detention_facility_code, false AS booked, latitude + longitude AS position
    FROM facility_list
), codes AS (
    SELECT detention_facility_code,
        count(*) FILTER (booked) AS stint_rows,
        count(*) FILTER (NOT booked) AS list_rows,
        count(DISTINCT person) AS persons,
        CASE WHEN stint_rows = 0 THEN 'unused'
             WHEN list_rows = 0 THEN 'unlisted'
             WHEN count(position) = 0 THEN 'no_coordinates'
             ELSE 'ok' END AS status
    FROM mentions WHERE detention_facility_code <> '' GROUP BY detention_facility_code
)
SELECT *, (
    SELECT min(listed.detention_facility_code) FROM codes listed
    WHERE code.status = 'unlisted' AND listed.list_rows > 0
        AND upper(trim(listed.detention_facility_code, ' '))
            = upper(trim(code.detention_facility_code, ' '))
) AS suggested_code
FROM codes code
