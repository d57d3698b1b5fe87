-- uses: census_clean
SELECT
    fips,
    census_year,
    string_agg(DISTINCT commodity, '|' ORDER BY commodity) AS commodities,
    count(DISTINCT commodity)::INT AS commodity_count
FROM census_clean
WHERE census_year IS NOT NULL AND commodity IS NOT NULL
GROUP BY ALL
