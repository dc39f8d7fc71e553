-- For each date of the panel, the persons and cases that the raw bookings hold and it does not.
-- uses: clean_stints, daily_panel, recorded_stints
WITH calendar AS (
    SELECT unnest(generate_series(min(detention_date), max(detention_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM daily_panel
), held AS (
    SELECT DISTINCT unique_identifier AS person, detention_date AS day FROM daily_panel
), covered AS (
    SELECT person, day, bool_and(book_out IS NULL) AS only_open
    FROM recorded_stints
    JOIN calendar ON day BETWEEN book_in::DATE AND coalesce(book_out, latest_book_out)::DATE
    WHERE NOT regexp_matches(person, '\([bB]\)|[bB]\([0-9]\)')
    GROUP BY ALL
), missed AS (
    SELECT *, person IN (SELECT unique_identifier FROM clean_stints) AS has_stints
    FROM covered ANTI JOIN held USING (person, day)
), cases AS (
    SELECT DISTINCT day, eid_case
    FROM raw_stints JOIN calendar ON detention_book_in_date_time::DATE <= day
    WHERE coalesce(detention_book_out_date_time::DATE >= day, true)
        AND (coalesce(unique_identifier, '') = ''
            OR regexp_matches(unique_identifier, '\([bB]\)|[bB]\([0-9]\)'))
), counts AS (
    SELECT day AS detention_date,
        (SELECT count(*) FROM held WHERE held.day = calendar.day) AS panel_persons,
        (SELECT count(*) FROM missed WHERE missed.day = calendar.day AND NOT has_stints)
            AS excluded,
        (SELECT count(*) FROM missed WHERE missed.day = calendar.day AND has_stints) AS unplaced,
        (SELECT count(*) FROM missed WHERE missed.day = calendar.day AND only_open) AS open_only,
        (SELECT count(eid_case) FROM cases WHERE cases.day = calendar.day) AS unidentified
    FROM calendar
)
SELECT *, panel_persons / nullif(panel_persons + excluded + unplaced + unidentified, 0) AS coverage
FROM counts
