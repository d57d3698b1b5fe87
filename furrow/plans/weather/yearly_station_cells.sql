-- Every listed county, year from census to census and measure, with the station mean if any.
-- uses: station_weather_pivot
WITH years AS (
    SELECT fips, unnest(range(2012, 2018))::INT AS obs_year, state_fips FROM counties
)
SELECT fips, obs_year, state_fips, measure, mean
FROM (FROM years LEFT JOIN station_weather_pivot USING (fips, obs_year))
UNPIVOT INCLUDE NULLS (mean FOR measure IN (cldd, htdd, prcp, tavg, tmax, tmin))
