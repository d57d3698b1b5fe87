-- uses: commodity_change_report, commodity_driver_report, factor_maps
SELECT 'weather_panel' AS table_name, count(*) AS row_count FROM weather_panel
UNION ALL SELECT 'indicator_panel', count(*) FROM indicator_panel
UNION ALL SELECT 'census_clean', count(*) FROM census_clean
UNION ALL SELECT 'census_combined', count(*) FROM census_combined
UNION ALL SELECT 'dollar_facts', count(*) FROM dollar_facts
UNION ALL SELECT 'commodity_change_report', count(*) FROM commodity_change_report
UNION ALL SELECT 'county_changes', count(*) FROM county_changes
UNION ALL SELECT 'commodity_driver_report', count(*) FROM commodity_driver_report
UNION ALL SELECT 'commodity_value_maps', count(*) FROM commodity_value_maps
UNION ALL SELECT 'factor_maps', count(*) FROM factor_maps
