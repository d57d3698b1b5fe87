-- uses: commodity_models
SELECT
    commodity, state_fips, rows_used AS train_rows, count(*) AS test_rows,
    sqrt(avg(pow(y - intercept - slope_1 * x1 - slope_2 * x2, 2))) AS rmse,
    sqrt(avg(pow(y - my, 2)) FILTER (status = 'ok')) AS baseline_rmse
FROM model_rows JOIN two_factor_fits USING (commodity, state_fips)
WHERE kind = 'holdout' AND y + x1 + x2 IS NOT NULL
    AND commodity IN (SELECT commodity FROM commodity_models WHERE status = 'ok')
GROUP BY ALL
