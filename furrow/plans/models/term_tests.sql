-- The t test of each coefficient, and of the first predictor before the second is added (term -1).
-- The t probability is the finite series of Abramowitz and Stegun, 26.7.3 and 26.7.4.
-- uses: commodity_models
WITH terms AS (
    SELECT
        commodity, df, sse,
        unnest([-1, 0, 1, 2]) AS term_no,
        unnest([predictor_1, 'intercept', predictor_1, predictor_2]) AS term,
        unnest([s1y / s11, intercept, slope_1, slope_2]) AS estimate,
        unnest([
            1 / s11,
            1 / rows_used + (m1 * m1 * s22 - 2 * m1 * m2 * s12 + m2 * m2 * s11) / det,
            s22 / det,
            s11 / det
        ]) AS unit_variance
    FROM commodity_models
    WHERE status = 'ok'
), angles AS (
    SELECT
        *,
        sqrt(unit_variance * sse / df) AS std_error,
        estimate / nullif(std_error, 0) AS t_value,
        atan(abs(t_value) / sqrt(df)) AS angle
    FROM terms
), tails AS (
    SELECT
        *,
        1 - df % 2 * 2 * angle / pi() - sin(angle) * coalesce(list_sum([
            pow(cos(angle), j) * exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) / sqrt(pi())
            FOR j IN range(df % 2, df - 1, 2)
        ]), 0) AS p
    FROM angles
)
SELECT *, if(p < 1e-12, 0, p) AS p_value FROM tails
