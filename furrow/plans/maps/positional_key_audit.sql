-- uses: county_changes
WITH codes AS (
    SELECT
        fips,
        state_fips,
        CASE WHEN regexp_full_match(cnty_fips, '[0-9]{1,18}') THEN cnty_fips::BIGINT END AS own_code
    FROM counties
), numbered AS (
    SELECT
        commodity, fips, state_fips,
        2 * row_number() OVER (PARTITION BY state_fips, commodity ORDER BY fips) - 1
            AS position_code,
        own_code
    FROM county_changes JOIN codes USING (fips, state_fips)
)
SELECT n.*, c.fips AS drawn_on_fips, c.fips IS DISTINCT FROM n.fips AS misplaced
FROM numbered AS n
LEFT JOIN (SELECT state_fips, own_code, min(fips) AS fips FROM codes GROUP BY ALL) AS c
    ON c.state_fips = n.state_fips AND c.own_code = n.position_code
