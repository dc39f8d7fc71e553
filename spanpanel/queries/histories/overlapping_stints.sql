-- Each stint with the earlier stint of its person that reaches furthest past its book-in.
-- uses: recorded_stints
SELECT person AS unique_identifier, stint.facility AS detention_facility_code,
    stint.book_in AS detention_book_in_date_time,
    earlier.book_out AS covered_until, earlier.facility AS other_facility,
    greatest(0, date_diff('minute', stint.book_in, least(stint.book_out, earlier.book_out)))
        AS overlap_minutes
FROM recorded_stints stint JOIN recorded_stints earlier USING (person)
WHERE (earlier.book_in, earlier.facility) < (stint.book_in, stint.facility)
    AND earlier.book_out > stint.book_in
QUALIFY 1 = row_number() OVER (
    PARTITION BY person, stint.facility, stint.book_in
    ORDER BY earlier.book_out DESC, earlier.facility)
