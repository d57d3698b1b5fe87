-- uses: dollar_facts
SELECT
    census_year,
    grouping(commodity) = 1 AS is_total,
    commodity,
    count(*) AS row_count,
    count(amount) AS amount_count,
    avg(amount) AS amount_mean,
    sum(amount) AS amount_sum
FROM dollar_facts
WHERE commodity IS NOT NULL
GROUP BY census_year, ROLLUP (commodity)
