-- Each charge text and its lowercased forms.
WITH split AS (
    SELECT final_charge, count(*) AS row_count,
        regexp_split_to_array(final_charge, '\([^()]*\)') AS words,
        regexp_extract_all(final_charge, '\([^()]*\)') AS code_list
    FROM raw_stints WHERE final_charge <> '' GROUP BY final_charge
), forms AS (
    SELECT final_charge, row_count, lower(final_charge) AS cleaned,
        array_to_string(
            list_transform(words, lambda word, place: concat(lower(word), code_list[place])), '')
            AS cleaned_corrected,
        nullif(array_to_string(code_list, ''), '') AS codes
    FROM split
)
SELECT *, count(DISTINCT cleaned_corrected) OVER (PARTITION BY cleaned) AS merged_variants
FROM forms
