-- uses: commodity_value_maps
WITH legends AS (
    SELECT commodity, unnest((SELECT list(class_label) FROM value_classes)) AS class_label
    FROM (SELECT DISTINCT commodity FROM commodity_value_maps)
), drawn AS (
    SELECT commodity, class_label, fips, sqmi
    FROM commodity_value_maps LEFT JOIN keyed_counties USING (fips)
    WHERE has_outline
)
SELECT
    commodity, class_label, class_code, colour,
    count(fips) AS county_count, coalesce(sum(sqmi), 0) AS sqmi_sum
FROM legends JOIN value_classes USING (class_label) LEFT JOIN drawn USING (commodity, class_label)
GROUP BY ALL
