-- uses: county_changes
SELECT
    commodity,
    if(value_change > 0, 'rise', 'fall') AS direction,
    (row_number() OVER (
        PARTITION BY commodity, value_change > 0 ORDER BY abs(value_change) DESC, fips
    ))::INT AS rank_no,
    fips, state_fips, county_name, value_change
FROM county_changes
WHERE value_change != 0
QUALIFY rank_no <= 10
