-- uses: station_weather_pivot
SELECT
    fips,
    obs_year,
    fips IN (SELECT fips FROM station_weather_pivot WHERE obs_year = 2017) AS in_both_years,
    cldd, htdd, prcp, tavg, tmax, tmin
FROM station_weather_pivot
WHERE obs_year IN (2012, 2017)
    AND fips IN (SELECT fips FROM station_weather_pivot WHERE obs_year = 2012)
