WITH items AS (
    SELECT
        data_item,
        count(*) AS row_count,
        [part FOR part IN string_split(trim(data_item, ' '), '-') IF part != ''] AS parts
    FROM census_raw
    WHERE data_item IS NOT NULL
    GROUP BY data_item
), measures AS (
    SELECT *, nullif(trim(parts[-1], ' '), '') AS measure FROM items
), qualifiers AS (
    SELECT
        *,
        nullif(trim([p FOR p IN string_split(measure, ',') IF p != ''][-1], ' '), '') AS qualifier
    FROM measures
), words AS (
    SELECT *, regexp_extract_all(qualifier, '[^ !$%&()*+,\-./;<^|]+')[-1] AS word FROM qualifiers
)
SELECT
    data_item,
    nullif(trim(parts[1], ' '), '') AS subject,
    measure,
    qualifier,
    if(contains(qualifier, 'MEASURED IN'), if(word = 'IN', 'Dollar', word), 'Missing') AS unit,
    row_count
FROM words
