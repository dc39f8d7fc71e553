-- Each facility's runs of arrivals that are at most 60 minutes apart.
-- uses: recorded_stints
WITH starts AS (
    SELECT facility, book_in AS wave_start
    FROM (SELECT DISTINCT facility, book_in FROM recorded_stints)
    QUALIFY 1 = count(*) OVER (
        PARTITION BY facility ORDER BY book_in RANGE INTERVAL 60 MINUTES PRECEDING)
)
SELECT starts.facility AS detention_facility_code, wave_start, max(book_in) AS wave_end,
    count(*) AS arrivals
FROM recorded_stints stint
ASOF JOIN starts ON stint.facility = starts.facility AND book_in >= wave_start
GROUP BY ALL
