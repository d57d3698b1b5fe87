-- uses: boundary_projection, county_changes
SELECT
    fips, segment_no, vertex_no, x, y, county_name,
    coalesce(COLUMNS('_change$'), 0.1),
    (9 - list_count([*COLUMNS('_change$')]))::INT AS filled_cells
FROM boundary_projection FULL JOIN (FROM county_changes WHERE commodity = 'FEED') USING (fips)
