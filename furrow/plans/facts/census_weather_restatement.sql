-- uses: census_clean, weather_cells, yearly_station_cells
WITH merged AS (
    SELECT r.fips, census_year, datatype, r.mean AS response, coalesce(r.mean, s.mean) AS best
    FROM weather_cells AS r
    JOIN yearly_station_cells AS s
        ON s.fips = r.fips AND obs_year = census_year AND upper(measure) = datatype
), filled AS (
    SELECT
        fips, census_year, datatype,
        100 * coalesce(best, median(best) OVER (PARTITION BY datatype)) AS cents,
        (count(best) OVER county_year - count(response) OVER county_year)::INT AS station_cells,
        (6 - count(best) OVER county_year)::INT AS filled_cells
    FROM merged
    WINDOW county_year AS (PARTITION BY fips, census_year)
), rounded AS (
    SELECT
        * EXCLUDE (cents),
        if(abs(cents - floor(cents) - 0.5) <= 1e-7, 2 * round(cents / 2), round(cents)) / 100 + 0.0
            AS value
    FROM filled
), panel AS (
    FROM rounded
    PIVOT (max(value) FOR lower(datatype) IN ('cldd', 'htdd', 'prcp', 'tavg', 'tmax', 'tmin'))
)
SELECT
    line_no, fips, census_year, state_fips, commodity, data_item, unit, amount,
    cldd, htdd, prcp, tavg, tmax, tmin, station_cells, filled_cells
FROM census_clean JOIN panel USING (fips, census_year)
