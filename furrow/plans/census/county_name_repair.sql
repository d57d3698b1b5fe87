-- uses: parsed_census, keyed_counties
WITH unknown AS (
    SELECT state_key, county_key, count(*) AS row_count
    FROM parsed_census ANTI JOIN keyed_counties USING (state_key, county_key)
    WHERE state_key IS NOT NULL AND county_key IS NOT NULL
    GROUP BY ALL
), candidates AS (
    -- levenshtein counts bytes, so each character first becomes one byte: its place in the pair.
    SELECT
        u.state_key,
        u.county_key,
        c.fips,
        string_split(u.county_key || c.county_key, '') AS letters,
        levenshtein(
            array_to_string(
                [chr(list_position(letters, x)) FOR x IN string_split(u.county_key, '')], ''
            ),
            array_to_string(
                [chr(list_position(letters, x)) FOR x IN string_split(c.county_key, '')], ''
            )
        )::INT AS edits
    FROM unknown AS u JOIN keyed_counties AS c USING (state_key)
    WHERE c.county_key IS NOT NULL
), nearest AS (
    FROM candidates
    WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY state_key, county_key)
)
SELECT
    state_key, county_key, row_count,
    min(fips) AS suggested_fips, min(edits) AS edits, count(fips) AS tied_candidates
FROM unknown LEFT JOIN nearest USING (state_key, county_key)
GROUP BY ALL
