-- uses: checked_responses
SELECT
    fips,
    count(response_id) AS attempts,
    last(
        CASE
            WHEN response_id IS NULL THEN 'not_requested'
            WHEN coalesce(trim(payload, ' '), '') = '' THEN 'no_payload'
            WHEN body IS NULL THEN 'malformed'
            ELSE 'no_results'
        END
        ORDER BY response_id
    ) AS reason,
    'locationid=FIPS:' || fips || '&limit=1000&startdate=2012-01-01&enddate=2017-12-31' AS request
FROM counties LEFT JOIN checked_responses USING (fips)
GROUP BY fips
HAVING count(records) = 0
