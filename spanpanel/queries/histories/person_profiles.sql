-- One row per person with their latest known attributes.
-- uses: prepared_stints
SELECT unique_identifier,
    any_value(gender ORDER BY book_in DESC NULLS LAST, gender) AS gender,
    any_value(ethnicity ORDER BY book_in DESC NULLS LAST, ethnicity) AS ethnicity,
    any_value(nullif(marital_status, 'Unknown') ORDER BY book_in DESC NULLS LAST, marital_status)
        AS marital_status,
    any_value(citizenship_country ORDER BY book_in DESC NULLS LAST, citizenship_country)
        AS citizenship_country,
    if(count(DISTINCT [birth_year]) = 1, min(birth_year), NULL) AS birth_year,
    count(DISTINCT [birth_year]) AS birth_years,
    count(DISTINCT gender) AS genders,
    count(DISTINCT ethnicity) AS ethnicities,
    count(DISTINCT stay_book_in_date) AS stays,
    min(book_in) AS first_book_in,
    max(book_in) AS last_book_in
FROM (SELECT *, detention_book_in_date_time AS book_in FROM prepared_stints)
WHERE unique_identifier IS NOT NULL
GROUP BY unique_identifier
