-- Stays with three moves in a week or a return, from all pairs of their visits.
-- uses: stay_visits
WITH per_move AS (
    SELECT person, stay_book_in_date, arrival.book_in, arrival.facility,
        count(other.origin) FILTER (other.book_in >= arrival.book_in
            AND other.book_in < arrival.book_in + INTERVAL 168 HOURS) AS in_week,
        bool_or(other.facility = arrival.facility AND other.book_in < arrival.book_in) AS is_return
    FROM stay_visits arrival JOIN stay_visits other USING (person, stay_book_in_date)
    WHERE arrival.origin IS NOT NULL
    GROUP BY ALL
)
SELECT person AS unique_identifier, stay_book_in_date, count(*) AS moves,
    max(in_week) AS most_in_7_days, count(*) FILTER (is_return) AS return_moves
FROM per_move
GROUP BY ALL
HAVING most_in_7_days >= 3 OR return_moves >= 1
