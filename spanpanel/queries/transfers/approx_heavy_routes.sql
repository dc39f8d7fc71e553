-- The routes of at least one in 500 stays.
-- uses: stay_routes
SELECT route, count(*) AS stays, (sum(count(*)) OVER ())::BIGINT AS total_stays
FROM stay_routes
GROUP BY route
QUALIFY stays >= 0.002 * total_stays
