WITH texts AS (
    SELECT trim(COLUMNS(* EXCLUDE (line_no, loaded_at, value_text))::VARCHAR, ' ')
    FROM census_raw
    WHERE coalesce(trim(value_text, ' '), '') NOT IN ('(D)', '(Z)')
), counts AS (
    SELECT column_name, entry, count(*) AS frequency
    FROM texts UNPIVOT (entry FOR column_name IN (COLUMNS(*)))
    WHERE entry != ''
    GROUP BY ALL
)
SELECT
    *,
    100 * frequency / sum(frequency) OVER whole AS pct,
    (sum(frequency) OVER so_far)::BIGINT AS cumulative_frequency,
    100 * sum(frequency) OVER so_far / sum(frequency) OVER whole AS cumulative_pct
FROM counts
WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY entry)
