-- A term's F is the square of its t in the model to which it has just been added.
-- uses: term_tests
SELECT
    commodity, term, ss_type,
    estimate * estimate / unit_variance AS sum_squares, t_value * t_value AS f_value, p_value
FROM term_tests
JOIN (VALUES (-1, 1), (2, 1), (1, 3), (2, 3)) AS kinds (term_no, ss_type) USING (term_no)
