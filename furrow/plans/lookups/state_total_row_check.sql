-- uses: indicator_cells
SELECT
    indicator,
    state_code,
    min(line_no) AS first_line_no,
    first(area_name ORDER BY line_no) AS first_area_name,
    min(line_no) FILTER (lower(trim(area_name, ' ')) = lower(trim(state_name, ' ')))
        AS total_line_no,
    coalesce(first_line_no = total_line_no, false) AS first_is_total,
    count(DISTINCT line_no) - 1 AS other_rows
FROM indicator_cells LEFT JOIN state_codes USING (state_code)
WHERE state_code IS NOT NULL
GROUP BY indicator, state_code
