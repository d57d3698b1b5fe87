-- uses: dated_readings
WITH latest AS (
    FROM dated_readings
    WHERE obs_year IS NOT NULL AND datatype IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station, obs_year, datatype
        ORDER BY sent_at DESC, reading DESC NULLS LAST, fips DESC NULLS LAST
    )
)
SELECT fips, obs_year, datatype, count(*) AS station_count, avg(reading) AS mean_reading
FROM latest
WHERE fips IS NOT NULL AND reading IS NOT NULL
GROUP BY ALL
