-- uses: census_csv_import
-- Inserted lines have only those fields that the import's report shows.
WITH sources AS (
    SELECT *, false AS downloaded FROM census_raw
    UNION ALL BY NAME
    SELECT i.*, true AS downloaded, received_at
    FROM census_csv_import AS i JOIN census_files USING (file_id)
    WHERE status = 'ok'
), keyed AS (
    SELECT
        *,
        [
            census_year::VARCHAR,
            nullif(lower(trim(state_name, ' ')), ''),
            nullif(lower(trim(county_name, ' ')), ''),
            nullif(trim(data_item, ' '), '')
        ] AS required,
        [nullif(trim(zip_code, ' '), ''), nullif(trim(domain_category, ' '), '')] AS optional
    FROM sources
), settled AS (
    SELECT
        *,
        row_number() OVER cell AS place,
        first_value(downloaded) OVER cell AS is_revised,
        first_value(value_text) OVER cell AS latest_value,
        bool_and(downloaded) OVER (PARTITION BY required, optional) AS is_new
    FROM keyed
    WHERE NOT downloaded OR list_count(required) = 4
    WINDOW cell AS (
        PARTITION BY required, optional
        ORDER BY downloaded DESC, received_at DESC, file_id DESC, file_line DESC
    )
)
SELECT * EXCLUDE (
    downloaded, file_id, file_line, status, received_at,
    required, optional, place, is_revised, latest_value, is_new
) REPLACE (
    if(is_revised, latest_value, value_text) AS value_text,
    coalesce(
        line_no,
        max(line_no) OVER ()
            + row_number() OVER (PARTITION BY downloaded ORDER BY file_id, file_line)
    ) AS line_no
)
FROM settled
WHERE NOT downloaded OR (is_new AND place = 1)
