-- The cleaned census matched to the population and unemployment lines of its county's name.
-- uses: census_clean, indicator_panel
WITH lines AS (
    SELECT *, lower(trim(county_name, ' ')) AS county_key FROM indicator_panel
)
SELECT
    c.*,
    p.line_no AS population_line, p.estimate AS population,
    u.line_no AS unemployment_line, u.estimate AS unemployment
FROM census_clean AS c
JOIN state_codes AS s USING (state_fips)
JOIN lines AS p
    ON p.indicator = 'population' AND p.census_year = c.census_year
    AND p.state_code = s.state_code AND p.county_key = lower(c.county_name)
JOIN lines AS u
    ON u.indicator = 'unemployment' AND u.census_year = c.census_year
    AND u.state_code = s.state_code AND u.county_key = lower(c.county_name)
