-- uses: change_values
SELECT
    commodity, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std_dev,
    sum(value) AS total, min(value) AS minimum, max(value) AS maximum
FROM change_values
GROUP BY ALL
