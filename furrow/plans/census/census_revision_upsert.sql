-- uses: census_csv_import
WITH sources AS (
    SELECT *, false AS downloaded, loaded_at AS published FROM census_raw
    UNION ALL BY NAME
    SELECT i.*, true AS downloaded, received_at AS published
    FROM census_csv_import AS i JOIN census_files USING (file_id)
    WHERE status = 'ok'
), versions AS (
    SELECT
        census_year,
        nullif(lower(trim(state_name, ' ')), '') AS state_key,
        nullif(lower(trim(county_name, ' ')), '') AS county_key,
        nullif(trim(zip_code, ' '), '') AS zip_code,
        nullif(trim(data_item, ' '), '') AS data_item,
        nullif(trim(domain_category, ' '), '') AS domain_category,
        nullif(trim(value_text, ' '), '') AS value_text,
        downloaded, published, line_no, file_id, file_line
    FROM sources
)
SELECT
    census_year, state_key, county_key, zip_code, data_item, domain_category,
    last(value_text ORDER BY downloaded, published, line_no, file_id, file_line) AS value_text,
    CASE
        WHEN bool_and(downloaded) THEN 'inserted'
        WHEN bool_or(downloaded) THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM versions
WHERE census_year IS NOT NULL AND state_key || county_key || data_item IS NOT NULL
GROUP BY ALL
