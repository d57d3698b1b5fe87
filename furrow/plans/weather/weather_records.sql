-- uses: checked_responses
WITH elements AS (
    SELECT
        response_id, fips,
        generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM checked_responses
), fields AS (
    SELECT
        *,
        split_part(record ->> 'date', '-', 1) AS year_text,
        if(json_type(record, '$.value') != 'VARCHAR', TRY_CAST(record ->> 'value' AS DOUBLE), NULL)
            AS number
    FROM elements
)
SELECT
    response_id,
    record_no,
    fips,
    CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text::INT END AS obs_year,
    record ->> 'datatype' AS datatype,
    record ->> 'station' AS station,
    if(isfinite(number), number, NULL) AS reading
FROM fields
