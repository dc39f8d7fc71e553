-- Completed stays over all subsets of gender, age band and citizenship.
-- uses: clean_stints
WITH stays AS (
    SELECT unique_identifier, stay_release_reason, year(stay_book_in_date) - birth_year AS age,
        coalesce(gender, '(missing)') AS gender_group,
        CASE WHEN age IS NULL THEN '(missing)' WHEN age >= 50 THEN '50+' WHEN age >= 35 THEN '35-49'
             WHEN age >= 25 THEN '25-34' ELSE 'under 25' END AS age_group,
        coalesce(citizenship_country, '(missing)') AS country
    FROM clean_stints WHERE rn = 1 AND stay_book_out_date IS NOT NULL
)
SELECT coalesce(gender_group, '(all)') AS gender, coalesce(age_group, '(all)') AS age_band,
    coalesce(country, '(all)') AS citizenship_country, count(*) AS stays,
    count(DISTINCT unique_identifier) AS persons,
    count(*) FILTER (stay_release_reason = 'Removed') AS removed_stays,
    removed_stays / count(*) AS removed_share
FROM stays
GROUP BY CUBE (gender_group, age_group, country)
HAVING count(*) > 0
