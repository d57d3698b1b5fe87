-- uses: ranked_dollar_rows
SELECT
    census_year, fips, commodity, line_no, state_fips, county_name, ag_district, subject, cv_text,
    amount, latitude, longitude, unemployment, population / nullif(sqmi, 0) AS pop_density,
    cldd, htdd, prcp, tavg, tmax, tmin
FROM ranked_dollar_rows
WHERE place = 1
