-- uses: census_csv_import
WITH ledger AS (
    SELECT file_name, last(file_id ORDER BY received_at, file_id) AS file_id, count(*) AS deliveries
    FROM census_files
    GROUP BY file_name
)
SELECT
    file_name, file_id, deliveries,
    count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status != 'ok') AS bad_lines
FROM ledger LEFT JOIN census_csv_import USING (file_id)
GROUP BY ALL
