-- Every cell of the census and the lookup tables as text, with its column's position and type.
-- Each column of an empty table has one entry that is not in_row.
WITH cells AS (
    SELECT 'census_raw' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM census_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'counties', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM counties)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'population_wide', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM population_wide)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'unemployment_wide', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM unemployment_wide)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name, ordinal_position::INT AS column_no, data_type, in_row,
    if(data_type = 'DOUBLE' AND NOT isfinite(TRY_CAST(cell AS DOUBLE)), NULL, cell) AS cell
FROM information_schema.columns
LEFT JOIN (SELECT *, true AS in_row FROM cells) USING (table_name, column_name)
WHERE table_name IN ('census_raw', 'counties', 'population_wide', 'unemployment_wide')
