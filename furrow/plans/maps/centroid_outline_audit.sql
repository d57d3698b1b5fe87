WITH edges AS (
    SELECT
        fips, segment_no, lon AS x1, lat AS y1,
        coalesce(lead(lon) OVER ring, first(lon) OVER ring) AS x2,
        coalesce(lead(lat) OVER ring, first(lat) OVER ring) AS y2
    FROM county_vertices
    WHERE isfinite(lon) AND isfinite(lat)
    WINDOW ring AS (PARTITION BY fips, segment_no ORDER BY vertex_no)
), beside AS (
    SELECT
        c.fips, e.fips AS outline, segment_no,
        centroid_x - x1 AS px, centroid_y - y1 AS py, x2 - x1 AS dx, y2 - y1 AS dy,
        least(greatest((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
        (y1 > centroid_y) != (y2 > centroid_y) AND px < py * dx / dy AS crosses
    FROM counties AS c
    JOIN edges AS e ON centroid_y BETWEEN least(y1, y2) - 1e-8 AND greatest(y1, y2) + 1e-8
    WHERE isfinite(centroid_x) AND isfinite(centroid_y)
), covers AS (
    SELECT DISTINCT fips, outline
    FROM beside
    GROUP BY fips, outline, segment_no
    HAVING count_if(crosses) % 2 = 1
        OR min(sqrt((px - along * dx) ^ 2 + (py - along * dy) ^ 2)) <= 1e-9
)
SELECT
    fips,
    CASE
        WHEN (isfinite(centroid_x) AND isfinite(centroid_y)) IS NOT true THEN 'no_point'
        WHEN bool_or(outline = fips) THEN 'own'
        WHEN count(outline) > 0 THEN 'other'
        WHEN fips NOT IN (SELECT fips FROM county_vertices) THEN 'no_outline'
        ELSE 'outside'
    END AS status,
    if(bool_or(outline = fips), fips, min(outline)) AS covering_fips,
    count(outline) AS cover_count
FROM counties LEFT JOIN covers USING (fips)
GROUP BY fips, centroid_x, centroid_y
