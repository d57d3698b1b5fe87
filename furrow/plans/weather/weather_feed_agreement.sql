-- uses: weather_cells, yearly_station_cells
SELECT
    census_year,
    datatype,
    count(*) FILTER (r.mean IS NOT NULL AND s.mean IS NOT NULL) AS shared,
    avg(s.mean - r.mean) AS bias,
    sqrt(avg((s.mean - r.mean) ** 2)) AS rmse,
    stddev_pop(r.mean) FILTER (s.mean IS NOT NULL) AS spread,
    count(*) - count(r.mean) AS gaps,
    count(s.mean) FILTER (r.mean IS NULL) AS fillable
FROM weather_cells AS r
JOIN yearly_station_cells AS s
    ON s.fips = r.fips AND obs_year = census_year AND upper(measure) = datatype
GROUP BY ALL
