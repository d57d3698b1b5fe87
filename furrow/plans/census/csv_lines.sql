-- Every line of every download, the header included, with its fields; null if its quotes are bad.
WITH files AS (
    SELECT file_id, string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(10)) AS lines
    FROM census_files
    WHERE csv_text NOT IN ('', chr(65279))
), lines AS (
    SELECT
        file_id,
        generate_subscripts(lines, 1)::INT AS file_line,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
)
SELECT
    file_id,
    file_line,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        trim(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ' ')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM lines
WHERE line != '' OR file_line = 1
