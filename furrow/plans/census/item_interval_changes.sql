-- uses: census_clean
WITH kept AS (
    SELECT c.*
    FROM census_clean AS c JOIN census_raw AS r USING (line_no)
    WHERE r.program_name = 'CENSUS' AND r.geo_level = 'COUNTY' AND r.domain_name = 'TOTAL'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY c.fips, c.data_item, c.census_year)
), pairs AS (
    SELECT
        a.fips, a.data_item, a.census_year AS base_year, a.unit,
        a.amount AS base_amount, b.amount AS next_amount,
        (b.amount - a.amount) / nullif(a.amount, 0) * 100 AS pct
    FROM kept AS a JOIN kept AS b USING (fips, data_item)
    WHERE b.census_year = a.census_year + 5
)
SELECT * EXCLUDE (pct), round((pct + sign(pct) * 1e-9) * 5) / 5 + 0.0 AS value_change FROM pairs
