-- The mean of each census year and measure in every county's latest usable response.
-- uses: weather_records
SELECT fips, obs_year AS census_year, response_id, datatype, avg(reading) AS mean
FROM (FROM weather_records QUALIFY response_id = max(response_id) OVER (PARTITION BY fips))
WHERE obs_year IN (2012, 2017)
    AND datatype IN ('CLDD', 'HTDD', 'PRCP', 'TAVG', 'TMAX', 'TMIN')
    AND reading IS NOT NULL
GROUP BY ALL
