-- uses: county_changes
WITH items AS (
    SELECT f.fips, f.commodity, f.census_year, f.amount, trim(r.data_item, ' ') AS item
    FROM dollar_facts AS f JOIN census_raw AS r USING (line_no)
)
SELECT
    fips, commodity, a.item AS item_2012, b.item AS item_2017,
    a.amount AS amount_2012, b.amount AS amount_2017, value_change
FROM county_changes
JOIN items AS a USING (fips, commodity)
JOIN items AS b USING (fips, commodity)
WHERE a.census_year = 2012 AND b.census_year = 2017 AND a.item != b.item
