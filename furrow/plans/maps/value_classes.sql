-- The legend of a value map. Changes are multiples of 0.2, so a low of -100.1 lets -100 in.
SELECT * FROM (VALUES
    (-100.1, -50, 1, '50 to 100% Decrease', 'red'),
    (-50, 0, 2, '0 to 50% Decrease', 'darkorange'),
    (0, 50, 3, '0 to 50% Increase', 'yellow'),
    (50, 300, 4, '50 to 300% Increase', 'palegreen'),
    (300, 3000, 5, '300 to 3000% Increase', 'mediumgreen'),
    (3000, 'inf'::DOUBLE, 6, '> 3000% Increase', 'darkgreen'),
    (NULL, NULL, NULL, 'No data', NULL),
    (NULL, NULL, NULL, 'Out of range', NULL)
) AS classes (low, high, class_code, class_label, colour)
