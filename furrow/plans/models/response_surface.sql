-- uses: commodity_models
WITH lines AS (
    SELECT *, unnest(range(21))::INT AS step_1 FROM commodity_models WHERE status = 'ok'
)
SELECT
    commodity, step_1, step_2, predictor_1, predictor_2,
    low1 + (high1 - low1) * step_1 / 20 AS x_1,
    low2 + (high2 - low2) * step_2 / 20 AS x_2,
    intercept + slope_1 * x_1 + slope_2 * x_2 AS predicted
FROM (SELECT *, unnest(range(21))::INT AS step_2 FROM lines)
