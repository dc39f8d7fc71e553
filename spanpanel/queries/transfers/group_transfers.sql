-- Runs of moves over one route that are at most 60 minutes apart and carry several persons.
-- uses: stay_visits
WITH starts AS (
    SELECT origin AS from_facility, facility AS to_facility, book_in AS first_arrival
    FROM (SELECT DISTINCT origin, facility, book_in FROM stay_visits WHERE origin IS NOT NULL)
    QUALIFY 1 = count(*) OVER (
        PARTITION BY origin, facility ORDER BY book_in RANGE INTERVAL 60 MINUTES PRECEDING)
)
SELECT from_facility, to_facility, first_arrival, max(book_in) AS last_arrival, count(*) AS moves,
    count(DISTINCT person) AS persons
FROM stay_visits
ASOF JOIN starts ON origin = from_facility AND facility = to_facility AND book_in >= first_arrival
GROUP BY ALL
HAVING persons >= 2
