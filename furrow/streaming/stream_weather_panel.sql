-- uses: response_means
SELECT fips, census_year, response_id, cldd, htdd, prcp, tavg, tmax, tmin
FROM response_means
PIVOT (max(mean) FOR lower(datatype) IN ('cldd', 'htdd', 'prcp', 'tavg', 'tmax', 'tmin'))
