-- Stays grouped by how many earlier stays of the person were not handed on.
-- uses: prepared_stints
WITH stays AS (
    SELECT unique_identifier, stay_book_in_date AS began,
        count(*) FILTER (stay_release_reason = 'Transferred') > 0 AS handed_on,
        first(stay_book_out_date ORDER BY stay_book_out_date DESC NULLS FIRST) AS ended
    FROM prepared_stints WHERE stay_id IS NOT NULL GROUP BY ALL
), chained AS (
    SELECT *, 1 + (
        SELECT count(*) FROM stays earlier
        WHERE earlier.unique_identifier = stay.unique_identifier
            AND earlier.began < stay.began AND NOT earlier.handed_on)::INT AS chain_number
    FROM stays stay
)
SELECT unique_identifier, chain_number, min(began) AS chain_start,
    last(ended ORDER BY began) AS chain_end, count(*) AS stays,
    last(handed_on ORDER BY began) AS dangling
FROM chained
GROUP BY ALL
