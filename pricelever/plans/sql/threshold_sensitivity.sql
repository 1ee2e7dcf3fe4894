WITH panel AS (SELECT product AS unit, category, price, demand FROM ($clean_rows)),
thresholds AS (
    FROM (VALUES (6), (12), (24)) AS a(min_rows), (VALUES (3), (5), (8)) AS b(min_prices),
        (VALUES (0.01e0), (0.05e0), (0.2e0)) AS c(min_r2), (VALUES (-20), (-10), (-5)) AS d(min_slope)
),
judged AS (
    SELECT thresholds.*, elasticity, elastic, exact_r2 >= min_r2 AS well_fit,
        exact_r2 >= min_r2 AND slope BETWEEN min_slope AND -0.05e0 AS reliable
    FROM thresholds LEFT JOIN ($rounded_lines) ON n >= min_rows AND n_prices >= min_prices
)
SELECT min_rows, min_prices, min_r2, min_slope, $summary_columns
FROM judged
GROUP BY min_rows, min_prices, min_r2, min_slope
