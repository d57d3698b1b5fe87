-- uses: commodity_totals
SELECT *, (row_number() OVER ranking)::INT AS rank_no
FROM commodity_totals
WHERE state_fips IS NOT NULL
WINDOW ranking AS (PARTITION BY state_fips, census_year ORDER BY total DESC NULLS LAST, commodity)
