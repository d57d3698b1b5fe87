-- uses: checked_responses
SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS responses,
    count(*) - count(records) AS failures,
    coalesce(sum(len(records)), 0)::BIGINT AS record_count,
    count(*) FILTER (len(records) >= 1000) AS full_pages
FROM checked_responses
GROUP BY ALL
