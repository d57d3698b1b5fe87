-- uses: station_weather_pivot
SELECT
    fips,
    if(obs_year <= 2013, 2012, 2017) AS census_year,
    obs_year,
    obs_year IN (2013, 2016) AS is_fallback,
    cldd, htdd, prcp, tavg, tmax, tmin
FROM station_weather_pivot
WHERE obs_year IN (2012, 2017) OR (
    obs_year IN (2013, 2016)
    AND fips NOT IN (SELECT fips FROM station_weather_pivot WHERE obs_year IN (2012, 2017))
)
