-- uses: yearly_station_cells
WITH filled AS (
    SELECT
        *, coalesce(mean, median(mean) OVER (PARTITION BY state_fips, obs_year, measure)) AS value
    FROM yearly_station_cells
)
SELECT
    fips,
    obs_year,
    state_fips,
    max(value) FILTER (measure = 'cldd') AS cldd,
    max(value) FILTER (measure = 'htdd') AS htdd,
    max(value) FILTER (measure = 'prcp') AS prcp,
    max(value) FILTER (measure = 'tavg') AS tavg,
    max(value) FILTER (measure = 'tmax') AS tmax,
    max(value) FILTER (measure = 'tmin') AS tmin,
    (count(value) - count(mean))::INT AS filled_cells
FROM filled
GROUP BY ALL
