-- uses: dollar_facts
WITH stages (stage_no, stage, row_count, line_count) AS (
    SELECT 1, 'raw', count(*), count(DISTINCT line_no) FROM census_raw
    UNION ALL
    SELECT 2, 'unsuppressed', count(*), count(DISTINCT line_no)
    FROM census_value_parse WHERE status != 'suppressed'
    UNION ALL
    SELECT 3, 'with_county', count(*), count(DISTINCT line_no) FROM census_clean
    UNION ALL
    SELECT 4, 'with_indicators', count(*), count(DISTINCT line_no) FROM census_with_indicators
    UNION ALL
    SELECT 5, 'with_weather', count(*), count(DISTINCT line_no) FROM census_combined
    UNION ALL
    SELECT 6, 'dollar', count(*), count(DISTINCT line_no) FROM ranked_dollar_rows
    UNION ALL
    SELECT 7, 'facts', count(*), count(DISTINCT line_no) FROM dollar_facts
)
SELECT *, coalesce(lag(line_count) OVER (ORDER BY stage_no) - line_count, 0) AS lines_lost
FROM stages
