-- Every listed county, census year and measure, with its own mean if it has one.
-- uses: response_means
WITH years AS (
    SELECT fips, unnest([2012, 2017]) AS census_year FROM counties
), cells AS (
    SELECT *, unnest(['CLDD', 'HTDD', 'PRCP', 'TAVG', 'TMAX', 'TMIN']) AS datatype FROM years
)
SELECT fips, census_year, datatype, mean
FROM cells LEFT JOIN response_means USING (fips, census_year, datatype)
