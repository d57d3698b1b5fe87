-- uses: commodity_value_maps, change_values
WITH schemes (factor, a, b, c, d) AS (
    VALUES
        ('unemployment_change', NULL, NULL, NULL, NULL),
        ('pop_density_change', 5, 5, 10, 15),
        ('cldd_change', 15, 15, 30, 60),
        ('htdd_change', 15, 15, 30, 45),
        ('prcp_change', 15, 10, 20, 30),
        ('tavg_change', 4, 4, 8, 12),
        ('tmin_change', 8, 8, 16, 24),
        ('tmax_change', 4, 3, 6, 9)
), cells AS (
    SELECT commodity, fips, has_outline, unnest((SELECT list(factor) FROM schemes)) AS variable
    FROM commodity_value_maps
    WHERE commodity = 'FEED'
), classed AS (
    SELECT
        factor, fips, has_outline, value AS factor_change,
        CASE
            WHEN value IS NULL OR (factor = 'pop_density_change' AND value < -10) THEN NULL
            WHEN a IS NOT NULL THEN 1 + len([e FOR e IN [-a, 0, b, c, d] IF value > e])
            WHEN value != -60 THEN 1 + len([e FOR e IN [-35, -40, -45, -50, -60] IF value <= e])
        END::INT AS class_code,
        if(a IS NULL, [
            '< 35% Decrease', '35 to 40% Decrease', '40 to 45% Decrease',
            '45 to 50% Decrease', '50 to 59% Decrease', '> 60% Decrease'
        ], [
            if(factor = 'pop_density_change', '5 to 10% Decrease', format('> {}% Decrease', a)),
            format('0 to {}% Decrease', a),
            format('0 to {}% Increase', b), format('{} to {}% Increase', b, c),
            format('{} to {}% Increase', c, d), format('> {}% Increase', d)
        ]) AS labels
    FROM cells
    LEFT JOIN change_values USING (commodity, fips, variable)
    JOIN schemes ON factor = variable
)
SELECT
    factor, fips, has_outline, factor_change, class_code,
    coalesce(labels[class_code], if(factor_change IS NULL, 'No data', 'Out of range'))
        AS class_label,
    colour
FROM classed LEFT JOIN value_classes USING (class_code)
