-- uses: two_factor_fits
SELECT
    state_fips, commodity, status, rows_read, rows_used, intercept,
    slope_1 AS unemployment_slope, slope_2 AS pop_density_slope, r_squared
FROM two_factor_fits
WHERE kind = 'demographic'
