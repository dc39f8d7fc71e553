-- Each booking's state in the extract and in every release that names it, beside the one before.
-- uses: recorded_stints, keyed_updates
SELECT *,
    lag(present, 1, false) OVER booking AS was_present,
    lag(book_out) OVER booking AS old_book_out,
    lag(reason) OVER booking AS old_reason
FROM (
    SELECT person, facility, book_in, NULL::DATE AS release_date, true AS present, book_out, reason
    FROM recorded_stints
    UNION ALL
    SELECT person, facility, book_in, release_date, NOT withdrawn, book_out, reason
    FROM keyed_updates)
WINDOW booking AS (PARTITION BY person, facility, book_in ORDER BY release_date NULLS FIRST)
