-- Each transfer that can be followed for 90 days, paired with every stint that stayed behind.
-- uses: clean_stints, stint_day_ranges
WITH stints AS (
    SELECT owned.*, final_order_yes_no, stay_book_out_date, stay_release_reason
    FROM stint_day_ranges owned JOIN clean_stints USING (detention_id)
), transfers AS (
    FROM stints
    WHERE next_detention_facility_code <> detention_facility_code
        AND last_day + 90 <= (SELECT max(last_day) FROM stints)
), outcomes AS (
    SELECT moved.detention_id, other.detention_id <> moved.detention_id AS is_peer,
        greatest(0, least(90, coalesce(other.stay_book_out_date - moved.last_day, 90))) AS held,
        coalesce(other.stay_release_reason = 'Removed'
            AND other.stay_book_out_date <= moved.last_day + 90, false) AS gone
    FROM transfers moved JOIN stints other USING (detention_facility_code, final_order_yes_no)
    WHERE other.detention_id = moved.detention_id
        OR (other.first_day <= moved.last_day AND moved.last_day < other.last_day)
)
SELECT detention_id, last_day AS transfer_date, detention_facility_code AS from_facility,
    next_detention_facility_code AS to_facility, distance_km,
    (max(held) FILTER (NOT is_peer))::INT AS days_held,
    bool_or(gone) FILTER (NOT is_peer) AS removed,
    count(*) FILTER (is_peer) AS peers,
    avg(held) FILTER (is_peer) AS peer_days_held,
    avg(gone::INT) FILTER (is_peer) AS peer_removed_share
FROM transfers JOIN outcomes USING (detention_id)
GROUP BY ALL
