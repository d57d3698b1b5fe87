-- uses: census_clean
WITH latest AS (
    SELECT c.fips, c.data_item, c.census_year, last(amount ORDER BY loaded_at, line_no) AS amount
    FROM census_clean AS c JOIN census_raw USING (line_no)
    WHERE unit = 'Dollar' AND amount IS NOT NULL AND geo_level = 'COUNTY' AND domain_name = 'TOTAL'
    GROUP BY ALL
), pairs AS (
    SELECT
        fips, data_item, a.amount AS amount_2012, b.amount AS amount_2017,
        (b.amount - a.amount) / nullif(a.amount, 0) * 100 AS pct
    FROM latest AS a JOIN latest AS b USING (fips, data_item)
    WHERE a.census_year = 2012 AND b.census_year = 2017
)
SELECT * EXCLUDE (pct), round((pct + sign(pct) * 1e-9) * 5) / 5 + 0.0 AS value_change FROM pairs
