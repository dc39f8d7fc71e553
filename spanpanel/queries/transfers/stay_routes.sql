-- The route of every stay.
-- uses: stay_visits
SELECT first(facility ORDER BY book_in, facility) AS first_facility, count(origin) AS moves,
    string_agg(facility, '>' ORDER BY book_in, facility) AS route
FROM stay_visits
GROUP BY person, stay_book_in_date
