-- uses: boundary_projection
WITH sides AS (
    SELECT
        fips, segment_no,
        first(x) OVER ring AS x0, first(y) OVER ring AS y0,
        x - x0 AS x1, y - y0 AS y1,
        coalesce(lead(x) OVER ring - x0, 0) AS x2, coalesce(lead(y) OVER ring - y0, 0) AS y2,
        x1 * y2 - x2 * y1 AS lace
    FROM boundary_projection
    WHERE x IS NOT NULL
    WINDOW ring AS (PARTITION BY fips, segment_no ORDER BY vertex_no)
), rings AS (
    SELECT
        fips,
        abs(sum(lace)) / 2 AS size,
        x0 + sum((x1 + x2) * lace) / (3 * sum(lace)) AS cx,
        y0 + sum((y1 + y2) * lace) / (3 * sum(lace)) AS cy
    FROM sides
    GROUP BY fips, segment_no, x0, y0
    HAVING size >= 1e-15
), plain AS (
    SELECT fips, avg(x) AS mx, avg(y) AS my
    FROM boundary_projection
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT
    fips,
    nullif(trim(county_name, ' '), '') AS label_text,
    count(size)::INT AS ring_count,
    coalesce(sum(size), 0) AS area,
    coalesce(sum(cx * size) / sum(size), mx) AS x,
    coalesce(sum(cy * size) / sum(size), my) AS y
FROM plain LEFT JOIN rings USING (fips) LEFT JOIN counties USING (fips)
GROUP BY fips, county_name, mx, my
