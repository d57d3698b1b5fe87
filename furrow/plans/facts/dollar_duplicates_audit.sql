-- uses: ranked_dollar_rows
SELECT
    line_no, fips, population_line, unemployment_line, census_year, commodity, subject, amount,
    kept_line_no, kept_amount,
    CASE
        WHEN line_no = kept_line_no THEN 'multiplied'
        WHEN subject IS DISTINCT FROM kept_subject THEN 'other_subject'
        WHEN amount IS DISTINCT FROM kept_amount THEN 'other_amount'
        ELSE 'repeat'
    END AS reason
FROM ranked_dollar_rows
WHERE place > 1
