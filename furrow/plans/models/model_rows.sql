-- The change rows with their commodity's two strongest factors, and those factors' values.
-- uses: change_correlations
WITH choices AS (
    SELECT
        commodity,
        list({'name': var_y, 'r': r} ORDER BY round(abs(r), 9) DESC, list_position([
            'unemployment_change', 'pop_density_change', 'cldd_change', 'htdd_change',
            'prcp_change', 'tavg_change', 'tmin_change', 'tmax_change'
        ], var_y)) AS best
    FROM change_correlations
    WHERE var_x = 'value_change' AND var_y != var_x AND r IS NOT NULL
    GROUP BY commodity
)
SELECT
    c.commodity, c.fips, c.state_fips,
    best[1].name AS predictor_1, best[2].name AS predictor_2, best[1].r AS r_1, best[2].r AS r_2,
    c.value_change AS y, a.value AS x1, b.value AS x2
FROM county_changes AS c
LEFT JOIN choices USING (commodity)
LEFT JOIN change_values AS a
    ON a.commodity = c.commodity AND a.fips = c.fips AND a.variable = best[1].name
LEFT JOIN change_values AS b
    ON b.commodity = c.commodity AND b.fips = c.fips AND b.variable = best[2].name
