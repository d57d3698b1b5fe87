-- Every year cell of both wide indicator files as a row, with a numeric estimate.
-- uses: number_texts
SELECT
    'population' AS indicator, line_no, fips, state_code, area_name,
    right(name, 4)::INT AS obs_year, amount AS estimate
FROM population_wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('pop_estimate_')))
LEFT JOIN number_texts ON text = cell
UNION ALL
SELECT
    'unemployment', line_no, fips, state_code, area_name,
    right(name, 4)::INT, if(isfinite(cell), cell, NULL)
FROM unemployment_wide UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('unemployment_rate_')))
