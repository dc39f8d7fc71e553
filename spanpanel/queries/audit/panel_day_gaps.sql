-- The dates between two panel rows of a stay that are more than a day apart.
-- uses: daily_panel
SELECT stay_id, detention_date + 1 AS gap_start,
    lead(detention_date) OVER stay - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days,
    unique_identifier, detention_facility_code AS facility_before,
    lead(detention_facility_code) OVER stay AS facility_after
FROM daily_panel
WINDOW stay AS (PARTITION BY stay_id ORDER BY detention_date)
QUALIFY gap_days > 0
