-- The combined dollar rows, each with its place among its duplicates and with the first of them.
-- uses: census_combined
SELECT
    *,
    row_number() OVER duplicates AS place,
    first(line_no) OVER duplicates AS kept_line_no,
    first(subject) OVER duplicates AS kept_subject,
    first(amount) OVER duplicates AS kept_amount
FROM census_combined
WHERE unit = 'Dollar'
WINDOW duplicates AS (
    PARTITION BY census_year, state_fips, lower(county_name), commodity
    ORDER BY line_no, fips, population_line, unemployment_line
)
