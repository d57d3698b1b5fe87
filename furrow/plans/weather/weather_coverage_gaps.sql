-- uses: yearly_station_cells
SELECT
    fips,
    obs_year,
    state_fips,
    count(*)::INT AS missing_count,
    string_agg(upper(measure), ' ' ORDER BY measure) AS missing_measures,
    fips NOT IN (SELECT fips FROM station_weather_pivot) AS never_observed
FROM yearly_station_cells
WHERE mean IS NULL
GROUP BY fips, obs_year, state_fips
