-- uses: county_changes, county_neighbours
WITH centred AS (
    SELECT commodity, fips, value_change - avg(value_change) OVER (PARTITION BY commodity) AS z
    FROM county_changes
    WHERE value_change IS NOT NULL
), lagged AS (
    SELECT a.commodity, a.fips, a.z, count(b.z) AS degree, sum(b.z) AS around
    FROM centred AS a
    LEFT JOIN county_neighbours AS n USING (fips)
    LEFT JOIN centred AS b ON b.commodity = a.commodity AND b.fips = n.neighbour_fips
    GROUP BY ALL
), sums AS (
    SELECT
        commodity,
        count(*) AS n,
        sum(degree) AS s0,
        2 * s0 AS s1,
        sum((2 * degree) ** 2) AS s2,
        if(min(z) < max(z), n / s0 * sum(z * around) / sum(z * z), NULL) AS morans_i,
        (n * n * s1 - n * s2 + 3 * s0 * s0) / ((n * n - 1) * s0 * s0) - 1 / (n - 1) ** 2 AS spread
    FROM lagged
    GROUP BY commodity
)
SELECT
    commodity, n, (s0 // 2)::BIGINT AS links, morans_i,
    CASE WHEN spread > 1e-15 THEN (morans_i + 1 / (n - 1)) / sqrt(spread) END AS z_score
FROM sums
