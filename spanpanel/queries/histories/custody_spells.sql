-- Runs of consecutive dates that some stint of the person covers.
-- uses: recorded_stints
WITH covered AS (
    SELECT person, facility, book_in,
        unnest(generate_series(
            book_in::DATE, coalesce(book_out, latest_book_out)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM recorded_stints
), runs AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY person ORDER BY day)::INT AS run FROM covered
)
SELECT person AS unique_identifier, min(day) AS spell_start, max(day) AS spell_end,
    count(DISTINCT day)::INT AS spell_days, count(DISTINCT (facility, book_in)) AS stints,
    count(DISTINCT facility) AS facilities
FROM runs
GROUP BY person, run
