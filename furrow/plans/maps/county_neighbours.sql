WITH points AS (
    SELECT DISTINCT fips, lon, lat FROM county_vertices WHERE isfinite(lon) AND isfinite(lat)
)
SELECT a.fips, b.fips AS neighbour_fips, count(*) AS shared_points
FROM points AS a JOIN points AS b USING (lon, lat)
WHERE a.fips != b.fips
GROUP BY ALL
HAVING count(*) >= 2
