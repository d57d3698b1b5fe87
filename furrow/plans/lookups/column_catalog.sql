-- uses: table_cells
SELECT
    table_name,
    column_name,
    column_no,
    if(data_type = 'VARCHAR', 'char', 'num') AS kind,
    count(in_row) AS row_count,
    count(in_row) FILTER (coalesce(trim(cell, ' '), '') = '') AS missing_count,
    max(length(cell)::INT) FILTER (data_type = 'VARCHAR') AS max_length
FROM table_cells
GROUP BY ALL
