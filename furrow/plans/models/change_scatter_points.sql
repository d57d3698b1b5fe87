-- uses: change_values
SELECT commodity, variable AS factor, fips, value AS x, value_change AS y
FROM change_values JOIN county_changes USING (commodity, fips)
WHERE variable != 'value_change' AND value IS NOT NULL AND value_change IS NOT NULL
