WITH points AS (
    SELECT
        *,
        min(lat) OVER state AS south,
        max(lat) OVER state AS north,
        (min(lon) OVER state + max(lon) OVER state) / 2 AS lon0
    FROM county_vertices
    WHERE isfinite(lon) AND isfinite(lat)
    WINDOW state AS (PARTITION BY state_fips)
), cones AS (
    SELECT
        *,
        radians(south + (north - south) / 4) AS p1,
        radians(south + (north - south) * 3 / 4) AS p2,
        if(abs(sin(p1) + sin(p2)) / 2 > 1e-9, (sin(p1) + sin(p2)) / 2, NULL) AS n,
        pow(cos(p1), 2) + 2 * n * sin(p1) AS c,
        sqrt(c - 2 * n * sin(radians(lat))) / n AS rho,
        sqrt(c - 2 * n * sin(radians((south + north) / 2))) / n AS rho0,
        n * radians(lon - lon0) AS theta
    FROM points
)
SELECT fips, segment_no, vertex_no, state_fips, rho * sin(theta) AS x, rho0 - rho * cos(theta) AS y
FROM cones
