SELECT
    line_no,
    row_number() OVER (
        ORDER BY
            census_year DESC NULLS LAST,
            state_name NULLS FIRST,
            county_name NULLS FIRST,
            commodity NULLS FIRST,
            line_no
    ) AS row_no,
    census_year, state_name, county_name, commodity
FROM census_raw
