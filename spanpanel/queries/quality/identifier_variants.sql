-- Identifiers that equal another once they are lowercased and stripped of outer spaces.
SELECT unique_identifier, count(*) AS row_count, lower(trim(unique_identifier, ' ')) AS canonical,
    count(*) OVER (PARTITION BY canonical) AS variants
FROM raw_stints
WHERE unique_identifier <> ''
GROUP BY unique_identifier
QUALIFY variants > 1
