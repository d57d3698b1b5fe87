-- uses: dollar_facts
WITH pairs AS (
    SELECT
        fips, commodity, a.state_fips, a.ag_district, a.county_name, a.latitude, a.longitude,
        a.subject,
        (b.amount - a.amount) / nullif(a.amount, 0) * 100 AS value_change,
        (b.unemployment - a.unemployment) / nullif(a.unemployment, 0) * 100 AS unemployment_change,
        (b.pop_density - a.pop_density) / nullif(a.pop_density, 0) * 100 AS pop_density_change,
        (b.cldd - a.cldd) / nullif(a.cldd, 0) * 100 AS cldd_change,
        (b.htdd - a.htdd) / nullif(a.htdd, 0) * 100 AS htdd_change,
        (b.prcp - a.prcp) / nullif(a.prcp, 0) * 100 AS prcp_change,
        (b.tavg - a.tavg) / nullif(a.tavg, 0) * 100 AS tavg_change,
        (b.tmin - a.tmin) / nullif(a.tmin, 0) * 100 AS tmin_change,
        (b.tmax - a.tmax) / nullif(a.tmax, 0) * 100 AS tmax_change
    FROM dollar_facts AS a JOIN dollar_facts AS b USING (fips, commodity)
    WHERE a.census_year = 2012 AND b.census_year = 2017
)
SELECT
    * NOT LIKE '%_change',
    round((COLUMNS('_change$') + sign(COLUMNS('_change$')) * 1e-9) * 5) / 5 + 0.0
FROM pairs
