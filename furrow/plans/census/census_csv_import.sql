-- uses: csv_lines
WITH lines AS (
    SELECT l.*, [lower(name) FOR name IN h.fields] AS headers
    FROM csv_lines AS l JOIN csv_lines AS h ON h.file_id = l.file_id AND h.file_line = 1
    WHERE l.file_line > 1
), checked AS (
    SELECT
        *,
        CASE
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) IS DISTINCT FROM len(headers) THEN 'field_count'
            WHEN NOT regexp_full_match(fields[list_position(headers, 'year')], '([0-9]{4})?')
                THEN 'bad_year'
            ELSE 'ok'
        END AS status
    FROM lines
), kept AS (
    SELECT *, if(status = 'ok', [nullif(f, '') FOR f IN fields], NULL) AS texts FROM checked
)
SELECT
    file_id,
    file_line,
    status,
    texts[list_position(headers, 'year')]::INT AS census_year,
    texts[list_position(headers, 'state')] AS state_name,
    texts[list_position(headers, 'county')] AS county_name,
    texts[list_position(headers, 'zip code')] AS zip_code,
    texts[list_position(headers, 'commodity')] AS commodity,
    texts[list_position(headers, 'data item')] AS data_item,
    texts[list_position(headers, 'domain category')] AS domain_category,
    texts[list_position(headers, 'value')] AS value_text,
    texts[list_position(headers, 'cv (%)')] AS cv_text
FROM kept
