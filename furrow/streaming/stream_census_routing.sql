-- uses: census_clean
SELECT
    CASE
        WHEN status = 'suppressed' THEN 'suppressed'
        WHEN line_no IN (SELECT line_no FROM census_clean) THEN 'kept'
        ELSE 'unmatched'
    END AS route,
    unit,
    count(*) AS row_count,
    sum(amount) AS amount_sum
FROM parsed_census
GROUP BY route, unit
