-- uses: dollar_facts
SELECT
    CASE
        WHEN grouping(state_fips) = 1 THEN 'all'
        WHEN grouping(ag_district) = 1 THEN 'state'
        ELSE 'district'
    END AS area_level,
    state_fips,
    ag_district,
    commodity,
    count(DISTINCT fips) AS county_count,
    sum(amount) FILTER (census_year = 2012) AS total_2012,
    sum(amount) FILTER (census_year = 2017) AS total_2017,
    (total_2017 - total_2012) / nullif(total_2012, 0) * 100 AS percent_change
FROM (SELECT * REPLACE (coalesce(ag_district, 'Missing') AS ag_district) FROM dollar_facts)
WHERE commodity IS NOT NULL
GROUP BY commodity, ROLLUP (state_fips, ag_district)
