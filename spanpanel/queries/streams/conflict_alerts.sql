-- Persons with several ends or end dates for one stay, or with several birth years.
-- uses: prepared_stints
WITH named AS (SELECT * FROM prepared_stints WHERE unique_identifier IS NOT NULL)
SELECT unique_identifier, 'stay_end' AS conflict FROM named
GROUP BY unique_identifier, stay_book_in_date HAVING count(DISTINCT [stay_book_out_date_time]) > 1
UNION
SELECT unique_identifier, 'stay_end_date' FROM named
GROUP BY unique_identifier, stay_book_in_date HAVING count(DISTINCT [stay_book_out_date]) > 1
UNION
SELECT unique_identifier, 'birth_year' FROM named
GROUP BY unique_identifier HAVING count(DISTINCT [birth_year]) > 1
