-- The row that sorts first of each facility code.
SELECT DISTINCT ON (detention_facility_code)
    detention_facility_code, latitude, longitude, city, state, type_detailed, type_grouped
FROM facility_list
ORDER BY ALL NULLS LAST
