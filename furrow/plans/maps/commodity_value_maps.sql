-- uses: county_changes, value_classes
WITH shown AS (
    SELECT commodity, fips FROM county_changes
    UNION
    SELECT commodity, unnest((SELECT list(DISTINCT fips) FROM county_vertices))
    FROM (SELECT DISTINCT commodity FROM county_changes)
)
SELECT
    commodity,
    fips,
    fips IN (SELECT fips FROM county_vertices) AS has_outline,
    value_change,
    class_code,
    coalesce(class_label, if(value_change IS NULL, 'No data', 'Out of range')) AS class_label,
    colour
FROM shown
LEFT JOIN county_changes USING (commodity, fips)
LEFT JOIN value_classes ON value_change > low AND value_change <= high
