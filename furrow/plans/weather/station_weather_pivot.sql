-- uses: dated_readings
SELECT
    fips,
    obs_year,
    avg(reading) FILTER (datatype = 'CLDD') AS cldd,
    avg(reading) FILTER (datatype = 'HTDD') AS htdd,
    avg(reading) FILTER (datatype = 'PRCP') AS prcp,
    avg(reading) FILTER (datatype = 'TAVG') AS tavg,
    avg(reading) FILTER (datatype = 'TMAX') AS tmax,
    avg(reading) FILTER (datatype = 'TMIN') AS tmin,
    count(*) AS reading_count,
    count(DISTINCT station) AS station_count
FROM dated_readings
WHERE fips IS NOT NULL AND obs_year IS NOT NULL AND reading IS NOT NULL
    AND datatype IN ('CLDD', 'HTDD', 'PRCP', 'TAVG', 'TMAX', 'TMIN')
GROUP BY ALL
