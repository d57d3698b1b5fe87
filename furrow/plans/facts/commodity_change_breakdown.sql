-- uses: dollar_facts
WITH figures AS (
    SELECT f.fips, f.commodity, f.census_year, f.amount, trim(r.data_item, ' ') AS item
    FROM dollar_facts AS f JOIN census_raw AS r USING (line_no)
    WHERE f.commodity IS NOT NULL AND f.amount IS NOT NULL
), movements AS (
    SELECT
        commodity,
        CASE
            WHEN a.item = b.item THEN 'same_item'
            WHEN a.item != b.item THEN 'other_item'
            WHEN a.item IS NULL THEN 'entered'
            ELSE 'left'
        END AS movement,
        count(*) AS county_count,
        sum(a.amount) AS total_2012,
        sum(b.amount) AS total_2017
    FROM (FROM figures WHERE census_year = 2012) AS a
    FULL JOIN (FROM figures WHERE census_year = 2017) AS b USING (fips, commodity)
    GROUP BY ALL
)
SELECT
    *,
    (total_2017 - total_2012) / nullif(total_2012, 0) * 100 AS percent_change,
    100 * (coalesce(total_2017, 0) - coalesce(total_2012, 0))
        / nullif(sum(total_2012) OVER (PARTITION BY commodity), 0) AS contribution
FROM movements
