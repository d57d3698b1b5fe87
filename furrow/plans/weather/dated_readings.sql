-- The station feed with the year of each reading.
SELECT
    * REPLACE (if(isfinite(reading), reading, NULL) AS reading),
    CASE
        WHEN regexp_full_match(split_part(obs_date, '-', 1), '[0-9]{4}') THEN obs_date[1:4]::INT
    END AS obs_year
FROM station_readings
