-- uses: change_values
WITH measured AS (
    SELECT fips, lower(datatype) || '_change' AS variable, count(mean) = 2 AS own
    FROM weather_cells
    GROUP BY ALL
), points AS (
    SELECT commodity, variable, own, value + 0 * value_change AS x, value_change + 0 * value AS y
    FROM change_values
    JOIN measured USING (fips, variable)
    JOIN county_changes USING (fips, commodity)
)
SELECT
    commodity,
    variable AS factor,
    count(x) AS n_all,
    if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(x, y), NULL) AS r_all,
    count(x) FILTER (own) AS n_measured,
    CASE
        WHEN least(count(DISTINCT x) FILTER (own), count(DISTINCT y) FILTER (own)) > 1
            THEN corr(x, y) FILTER (own)
    END AS r_measured
FROM points
GROUP BY ALL
