-- uses: commodity_models
SELECT
    commodity, status, predictor_1, predictor_2, r_1, r_2, rows_read, rows_used,
    intercept, slope_1, slope_2, r_squared
FROM commodity_models
