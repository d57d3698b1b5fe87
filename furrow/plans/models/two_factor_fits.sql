-- All two-predictor fits in closed form: per commodity ('chosen'), without one state ('holdout'),
-- and on the demographic factors within a state ('demographic').
-- uses: model_rows
WITH samples AS (
    SELECT 'chosen' AS kind, commodity, NULL AS state_fips, y, x1, x2 FROM model_rows
    UNION ALL
    SELECT
        'holdout', commodity, held.state_fips, if(r.state_fips != held.state_fips, y, NULL), x1, x2
    FROM model_rows AS r
    JOIN (SELECT DISTINCT commodity, state_fips FROM model_rows) AS held USING (commodity)
    UNION ALL
    SELECT
        'demographic', commodity, state_fips, value_change, unemployment_change, pop_density_change
    FROM county_changes
), complete AS (
    SELECT kind, commodity, state_fips, COLUMNS('^(y|x1|x2)$') + 0 * (y + x1 + x2) AS "\0"
    FROM samples
), sums AS (
    SELECT
        kind, commodity, state_fips, count(*) AS rows_read, count(y) AS rows_used,
        avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
        min(x1) AS low1, max(x1) AS high1, min(x2) AS low2, max(x2) AS high2,
        regr_sxy(x1, x1) AS s11, regr_sxy(x1, x2) AS s12, regr_sxy(x2, x2) AS s22,
        regr_sxy(x1, y) AS s1y, regr_sxy(x2, y) AS s2y, regr_sxy(y, y) AS syy,
        CASE
            WHEN rows_used < 4 THEN 'too_few'
            WHEN min(y) = max(y) OR low1 = high1 OR low2 = high2 THEN 'degenerate'
            WHEN s12 * s12 / (s11 * s22) > 0.999999999 THEN 'degenerate'
            ELSE 'ok'
        END AS status
    FROM complete
    GROUP BY kind, commodity, state_fips
)
SELECT
    *,
    if(status = 'ok', s11 * s22 - s12 * s12, NULL) AS det,
    (s22 * s1y - s12 * s2y) / det AS slope_1,
    (s11 * s2y - s12 * s1y) / det AS slope_2,
    my - slope_1 * m1 - slope_2 * m2 AS intercept,
    (slope_1 * s1y + slope_2 * s2y) / syy AS r_squared,
    if(r_squared > 1 - 1e-12, 0, syy * (1 - r_squared)) AS sse,
    rows_used - 3 AS df
FROM sums
