-- Every census row with its name keys, tidied texts and parsed value and item.
-- uses: census_value_parse, data_item_parse
SELECT
    r.* REPLACE (
        nullif(trim(r.commodity, ' '), '') AS commodity,
        nullif(trim(r.data_item, ' '), '') AS data_item,
        nullif(trim(r.ag_district, ' '), '') AS ag_district,
        nullif(trim(r.cv_text, ' '), '') AS cv_text
    ),
    nullif(lower(trim(r.state_name, ' ')), '') AS state_key,
    nullif(lower(trim(r.county_name, ' ')), '') AS county_key,
    v.status,
    v.amount,
    i.subject,
    coalesce(i.unit, 'Missing') AS unit
FROM census_raw AS r
JOIN census_value_parse AS v ON v.line_no = r.line_no
LEFT JOIN data_item_parse AS i ON i.data_item = r.data_item
