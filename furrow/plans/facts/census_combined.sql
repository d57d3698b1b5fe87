-- uses: census_with_indicators, weather_panel
SELECT
    line_no, fips, population_line, unemployment_line, census_year, state_fips, county_name,
    ag_district, commodity, subject, unit, amount, cv_text, sqmi, latitude, longitude,
    population, unemployment, cldd, htdd, prcp, tavg, tmax, tmin
FROM census_with_indicators JOIN weather_panel USING (fips, census_year)
