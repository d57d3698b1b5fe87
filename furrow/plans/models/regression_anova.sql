-- uses: commodity_models
SELECT
    commodity, rows_read, rows_used, df AS df_error,
    syy - sse AS ss_model, sse AS ss_error, syy AS ss_total,
    (ss_model / 2) / nullif(sse / df, 0) AS f_value,
    if(pow(1 + 2 * f_value / df, -df / 2) < 1e-12, 0, pow(1 + 2 * f_value / df, -df / 2))
        AS p_value,
    r_squared,
    sqrt(sse / df) AS root_mse,
    if(abs(my) > 1e-9, 100 * root_mse / my, NULL) AS coeff_var,
    my AS target_mean
FROM commodity_models
WHERE status = 'ok'
