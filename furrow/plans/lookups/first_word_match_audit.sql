-- uses: indicator_panel, keyed_counties
WITH shortened AS (
    SELECT *, split_part(county_name, ' ', 1) AS first_word
    FROM indicator_panel
    WHERE census_year = 2012 AND contains(trim(county_name, ' '), ' ')
)
SELECT
    indicator, line_no, s.state_code, s.county_name, first_word,
    min(c.fips) AS matched_fips,
    if(count(c.fips) > 0, 'misplaced', 'lost') AS outcome
FROM shortened AS s
LEFT JOIN (FROM keyed_counties JOIN state_codes USING (state_fips)) AS c
    ON c.state_code = s.state_code AND c.county_key = lower(first_word)
GROUP BY ALL
HAVING (min(c.fips) = min(s.fips)) IS NOT true
