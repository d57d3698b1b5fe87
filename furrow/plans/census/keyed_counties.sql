-- The county list with the keys by which census rows find a county.
SELECT
    fips,
    state_fips,
    trim(county_name, ' ') AS county_name,
    if(isfinite(sqmi), sqmi, NULL) AS sqmi,
    if(isfinite(centroid_y), centroid_y, NULL) AS latitude,
    if(isfinite(centroid_x), centroid_x, NULL) AS longitude,
    nullif(lower(trim(state_name, ' ')), '') AS state_key,
    nullif(lower(trim(county_name, ' ')), '') AS county_key
FROM counties
