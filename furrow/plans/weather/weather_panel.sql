-- uses: weather_cells
WITH filled AS (
    SELECT
        fips, census_year, datatype,
        100 * coalesce(mean, median(mean) OVER (PARTITION BY datatype)) AS cents,
        (6 - count(mean) OVER (PARTITION BY fips, census_year))::INT AS filled_cells
    FROM weather_cells
), rounded AS (
    SELECT
        * EXCLUDE (cents),
        if(abs(cents - floor(cents) - 0.5) <= 1e-7, 2 * round(cents / 2), round(cents)) / 100 + 0.0
            AS value
    FROM filled
)
SELECT fips, census_year, cldd, htdd, prcp, tavg, tmax, tmin, filled_cells
FROM rounded
PIVOT (max(value) FOR lower(datatype) IN ('cldd', 'htdd', 'prcp', 'tavg', 'tmax', 'tmin'))
