-- uses: change_correlations
SELECT commodity, var_x, (row_number() OVER strongest)::INT AS rank_no, var_y, n, r
FROM change_correlations
WHERE r IS NOT NULL
WINDOW strongest AS (PARTITION BY commodity, var_x ORDER BY round(abs(r), 9) DESC, var_y)
QUALIFY rank_no <= 3
