-- The t probability is the finite series of Abramowitz and Stegun, 26.7.3 and 26.7.4.
-- uses: change_values
WITH pairs AS (
    SELECT
        commodity, a.variable AS var_x, b.variable AS var_y,
        a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM change_values AS a JOIN change_values AS b USING (commodity, fips)
), matrix AS (
    SELECT
        commodity, var_x, var_y, count(x) AS n,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs
    GROUP BY ALL
), tested AS (
    SELECT
        *,
        asin(least(abs(r), 1)) AS angle,
        1 - n % 2 * 2 * angle / pi() - sin(angle) * coalesce(list_sum([
            pow(cos(angle), j) * exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) / sqrt(pi())
            FOR j IN range(n % 2, n - 3, 2)
        ]), 0) AS p
    FROM matrix
)
SELECT
    commodity, var_x, var_y, n, r,
    CASE
        WHEN r IS NULL OR n < 3 OR var_x = var_y THEN NULL
        WHEN p < 1e-12 OR r * r > 1 - 1e-12 THEN 0
        ELSE p
    END AS p_value
FROM tested
