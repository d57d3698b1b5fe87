-- uses: county_changes
WITH patterns AS (
    SELECT
        commodity,
        value_change,
        array_to_string([if(c IS NULL, '.', 'X') FOR c IN changes], '') AS missing_pattern
    FROM (SELECT *, [*COLUMNS('_change$')] AS changes FROM county_changes)
)
SELECT
    commodity,
    missing_pattern,
    missing_pattern = 'XXXXXXXXX' AS is_complete,
    count(*) AS county_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY commodity) AS pct,
    avg(value_change) AS mean_value_change
FROM patterns
GROUP BY commodity, missing_pattern
