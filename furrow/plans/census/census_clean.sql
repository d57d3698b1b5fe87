-- uses: parsed_census, keyed_counties
SELECT
    line_no, fips, census_year, state_fips, c.county_name, ag_district, commodity, data_item,
    subject, unit, amount, cv_text, sqmi, latitude, longitude
FROM parsed_census JOIN keyed_counties AS c USING (state_key, county_key)
WHERE status != 'suppressed'
