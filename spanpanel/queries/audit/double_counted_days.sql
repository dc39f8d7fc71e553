-- Persons and dates with several panel rows.
-- uses: daily_panel
SELECT unique_identifier, detention_date, count(*) AS panel_rows
FROM daily_panel
GROUP BY ALL
HAVING panel_rows > 1
