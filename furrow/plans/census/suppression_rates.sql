-- uses: parsed_census
SELECT
    census_year,
    state_key,
    commodity,
    count(*) AS row_count,
    count(*) FILTER (trim(value_text, ' ') = '(D)') AS withheld_count,
    count(*) FILTER (trim(value_text, ' ') = '(Z)') AS near_zero_count,
    count(*) FILTER (status IN ('blank', 'unreadable')) AS unusable_count,
    100 * count(*) FILTER (status = 'suppressed') / count(*) AS suppressed_pct
FROM parsed_census
GROUP BY ALL
