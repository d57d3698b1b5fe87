-- uses: number_texts
SELECT
    line_no,
    CASE
        WHEN trim(value_text, ' ') IN ('(D)', '(Z)') THEN 'suppressed'
        WHEN coalesce(trim(value_text, ' '), '') = '' THEN 'blank'
        WHEN amount IS NOT NULL THEN 'number'
        ELSE 'unreadable'
    END AS status,
    amount
FROM census_raw LEFT JOIN number_texts ON text = value_text
