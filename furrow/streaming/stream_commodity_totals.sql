-- uses: census_clean
WITH counted AS (
    FROM census_clean
    WHERE unit = 'Dollar' AND census_year IS NOT NULL AND commodity IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY census_year, state_fips, lower(county_name), commodity ORDER BY line_no
    )
)
SELECT
    census_year,
    commodity,
    count(*) AS county_count,
    sum(amount) AS total,
    CASE
        WHEN total < 0 OR total >= 1e12 THEN round(total)::HUGEINT::VARCHAR
        WHEN total < 1e3 THEN printf('$%.0f', round(total))
        WHEN total < 1e6 THEN printf('$%.1fK', round(total / 1e2) / 10)
        WHEN total < 1e9 THEN printf('$%.1fM', round(total / 1e5) / 10)
        ELSE printf('$%.1fB', round(total / 1e8) / 10)
    END AS total_label
FROM counted
GROUP BY census_year, commodity
