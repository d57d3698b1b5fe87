-- uses: weather_records, dated_readings
SELECT feed, fips, obs_year, datatype, station, reading, response_id, sent_at
FROM (
    SELECT 'response' AS feed, * FROM weather_records
    UNION ALL BY NAME
    SELECT 'station' AS feed, * FROM dated_readings
)
