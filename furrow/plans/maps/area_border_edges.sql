-- The edges that are left of each district and same-colour region, before they are put in rings.
-- uses: commodity_value_maps, county_neighbours, dollar_facts
WITH RECURSIVE links AS (
    SELECT a.commodity, a.fips, neighbour_fips
    FROM commodity_value_maps AS a
    JOIN county_neighbours USING (fips)
    JOIN commodity_value_maps AS b
        ON b.fips = neighbour_fips AND b.commodity = a.commodity AND b.class_code = a.class_code
), reached (commodity, fips, source) AS (
    SELECT commodity, fips, fips FROM commodity_value_maps WHERE class_code IS NOT NULL
    UNION
    SELECT commodity, neighbour_fips, source FROM reached JOIN links USING (commodity, fips)
), members AS (
    SELECT commodity, fips, min(source) AS area_fips FROM reached GROUP BY commodity, fips
    UNION ALL
    SELECT NULL, fips, min(fips) OVER (PARTITION BY state_fips, ag_district)
    FROM (SELECT * FROM dollar_facts QUALIFY line_no = min(line_no) OVER (PARTITION BY fips))
    WHERE ag_district IS NOT NULL
), sides AS (
    SELECT
        fips, segment_no, vertex_no,
        [lon, lat] AS a,
        first([lon, lat]) OVER ring AS o,
        coalesce(lead([lon, lat]) OVER ring, o) AS b
    FROM county_vertices
    WHERE isfinite(lon) AND isfinite(lat)
    WINDOW ring AS (PARTITION BY fips, segment_no ORDER BY vertex_no)
), directed AS (
    SELECT
        fips, segment_no, vertex_no,
        sum((a[1] - o[1]) * (b[2] - o[2]) - (b[1] - o[1]) * (a[2] - o[2]))
            OVER (PARTITION BY fips, segment_no) / 2 AS area,
        if(area > 0, a, b) AS tail,
        if(area > 0, b, a) AS head
    FROM sides
)
SELECT
    commodity, fips, segment_no, vertex_no, area_fips,
    tail[1] AS from_lon, tail[2] AS from_lat, head[1] AS to_lon, head[2] AS to_lat
FROM directed JOIN members USING (fips)
WHERE abs(area) >= 1e-10 AND tail != head
WINDOW way AS (PARTITION BY commodity, area_fips, tail, head)
QUALIFY row_number() OVER (way ORDER BY fips, segment_no, vertex_no)
    > count(*) OVER (PARTITION BY commodity, area_fips, least(tail, head), greatest(tail, head))
        - count(*) OVER way
