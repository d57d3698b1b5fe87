-- uses: commodity_models
SELECT
    commodity, fips, y AS value_change,
    intercept + slope_1 * x1 + slope_2 * x2 AS predicted,
    y - predicted AS residual
FROM model_rows JOIN commodity_models USING (commodity)
WHERE status = 'ok'
