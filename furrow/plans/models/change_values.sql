-- The change table with one row per county, commodity and change, null ones included.
-- uses: county_changes
SELECT commodity, fips, state_fips, variable, value
FROM county_changes UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('_change$')))
