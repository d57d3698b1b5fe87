-- Each commodity's fit on its two strongest factors, with their names.
-- uses: two_factor_fits
SELECT *
FROM two_factor_fits
JOIN (SELECT DISTINCT commodity, predictor_1, predictor_2, r_1, r_2 FROM model_rows)
    USING (commodity)
WHERE kind = 'chosen'
