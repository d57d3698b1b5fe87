-- uses: indicator_cells
SELECT
    indicator, line_no, obs_year AS census_year, fips, state_code,
    nullif(
        regexp_replace(regexp_replace(trim(area_name, ' '), ', [A-Z]{2}$', ''), ' County$', ''), ''
    ) AS county_name,
    estimate
FROM indicator_cells
WHERE state_code IS NOT NULL AND obs_year IN (2012, 2017)
QUALIFY line_no > min(line_no) OVER (PARTITION BY indicator, state_code)
