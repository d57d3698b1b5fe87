-- uses: commodity_totals, commodity_change_report
WITH bars AS (
    SELECT 'total_' || census_year AS chart, commodity, total AS height
    FROM commodity_totals
    WHERE state_fips IS NULL
    UNION ALL
    SELECT 'percent_change', commodity, percent_change FROM commodity_change_report
)
SELECT *, (row_number() OVER (PARTITION BY chart ORDER BY height DESC, commodity))::INT AS bar_no
FROM bars
WHERE height IS NOT NULL
