-- Each response once, with its records if it is usable.
WITH objects AS (
    SELECT DISTINCT
        response_id, fips, fetched_at, payload,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
            AS body
    FROM weather_responses
)
SELECT
    *,
    CASE WHEN json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results[*]') END
        AS records
FROM objects
