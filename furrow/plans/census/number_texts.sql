-- Every published number text, from the census and the population file, with its amount.
WITH texts AS (
    SELECT value_text AS text FROM census_raw
    UNION
    SELECT unnest([*COLUMNS('pop_estimate_')]) FROM population_wide
), bare AS (
    SELECT text, regexp_replace(text, '[, $%]', '', 'g') AS digits FROM texts
)
SELECT
    text,
    CASE
        WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN digits::DOUBLE
        WHEN regexp_full_match(digits, '\(([0-9]+\.?[0-9]*|\.[0-9]+)\)') THEN -digits[2:-2]::DOUBLE
    END + 0.0 AS amount
FROM bare
