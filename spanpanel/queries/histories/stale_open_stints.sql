-- Open stints with all later stints of their person.
-- uses: recorded_stints
SELECT person AS unique_identifier, stint.facility AS detention_facility_code,
    stint.book_in AS detention_book_in_date_time,
    min(later.book_in) AS next_book_in,
    first(later.facility ORDER BY later.book_in, later.facility) AS next_facility,
    count(*) AS later_stints,
    greatest(0, max(stint.latest_book_out)::DATE - min(later.book_in)::DATE)::INT AS phantom_days
FROM recorded_stints stint JOIN recorded_stints later USING (person)
WHERE stint.book_out IS NULL AND later.book_in > stint.book_in
GROUP BY ALL
