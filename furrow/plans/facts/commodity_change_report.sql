-- uses: commodity_totals
SELECT
    commodity,
    a.total AS total_2012,
    b.total AS total_2017,
    a.total_label AS label_2012,
    b.total_label AS label_2017,
    (b.total - a.total) / nullif(a.total, 0) * 100 AS percent_change,
    (row_number() OVER (ORDER BY percent_change DESC NULLS LAST, commodity))::INT AS rank_no
FROM commodity_totals AS a JOIN commodity_totals AS b USING (commodity)
WHERE a.census_year = 2012 AND a.state_fips IS NULL
    AND b.census_year = 2017 AND b.state_fips IS NULL
