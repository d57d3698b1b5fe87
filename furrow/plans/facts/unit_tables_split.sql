-- uses: census_combined
SELECT
    unit,
    (row_number() OVER (ORDER BY unit))::INT AS ordinal,
    count(*) AS row_count,
    count(DISTINCT fips) AS county_count,
    sum(amount) AS amount_sum
FROM census_combined
GROUP BY unit
