-- uses: indicator_cells, keyed_counties
WITH firsts AS (
    FROM indicator_cells QUALIFY line_no = min(line_no) OVER (PARTITION BY indicator, fips)
), series AS (
    SELECT
        fips, obs_year, sqmi,
        max(estimate) FILTER (indicator = 'population') AS population,
        max(estimate) FILTER (indicator = 'unemployment') AS unemployment
    FROM (SELECT fips, sqmi, unnest(range(2010, 2019))::INT AS obs_year FROM keyed_counties)
    LEFT JOIN firsts USING (fips, obs_year)
    GROUP BY ALL
)
SELECT
    s.fips, s.obs_year, s.population, s.unemployment,
    s.population / nullif(s.sqmi, 0) AS pop_density,
    (s.population - p.population) / nullif(p.population, 0) * 100 AS population_growth
FROM series AS s LEFT JOIN series AS p ON p.fips = s.fips AND p.obs_year = s.obs_year - 1
