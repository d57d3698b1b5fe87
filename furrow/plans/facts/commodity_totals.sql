-- Each commodity's yearly total with its money label, per state and, with a null state, overall.
-- uses: dollar_facts
SELECT
    state_fips,
    census_year,
    commodity,
    sum(amount) AS total,
    CASE
        WHEN total < 0 OR total >= 1e12 THEN round(total)::HUGEINT::VARCHAR
        WHEN total < 1e3 THEN printf('$%.0f', round(total))
        WHEN total < 1e6 THEN printf('$%.1fK', round(total / 1e2) / 10)
        WHEN total < 1e9 THEN printf('$%.1fM', round(total / 1e5) / 10)
        ELSE printf('$%.1fB', round(total / 1e8) / 10)
    END AS total_label
FROM dollar_facts
WHERE commodity IS NOT NULL
GROUP BY census_year, commodity, ROLLUP (state_fips)
