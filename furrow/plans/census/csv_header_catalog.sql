-- uses: csv_lines
WITH cells AS (
    SELECT
        l.file_id,
        l.file_line,
        generate_subscripts(l.fields, 1)::INT AS column_no,
        unnest(l.fields) AS text
    FROM csv_lines AS l JOIN csv_lines AS h ON h.file_id = l.file_id AND h.file_line = 1
    WHERE len(l.fields) = len(h.fields)
), stems AS (
    SELECT
        file_id,
        column_no,
        if(regexp_matches(text, '^([0-9]|$)'), '_', '')
            || lower(regexp_replace(text, '[^A-Za-z0-9]', '_', 'g')) AS stem
    FROM cells
    WHERE file_line = 1
), names AS (
    SELECT
        file_id,
        column_no,
        concat(stem, nullif(row_number() OVER (PARTITION BY file_id, stem ORDER BY column_no), 1))
            AS column_name
    FROM stems
)
SELECT
    column_name,
    count(DISTINCT file_id) AS file_count,
    min(column_no) AS first_column_no,
    count(text) AS filled_fields,
    max(length(text))::INT AS max_length,
    CASE
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM names
LEFT JOIN (FROM cells WHERE file_line > 1 AND text != '') USING (file_id, column_no)
GROUP BY column_name
