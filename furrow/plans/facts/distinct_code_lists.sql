-- uses: dollar_facts
WITH entries (list_name, entry) AS (
    SELECT 'unit', unit FROM census_combined
    UNION SELECT 'commodity', commodity FROM dollar_facts
    UNION SELECT 'subject', subject FROM dollar_facts
)
SELECT
    *,
    row_number() OVER (PARTITION BY list_name ORDER BY entry) AS ordinal,
    count(*) OVER (PARTITION BY list_name) AS list_size
FROM entries
WHERE entry IS NOT NULL
