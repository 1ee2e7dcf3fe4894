WITH slopes AS (
    SELECT product, n, elasticity,
        CASE WHEN min(y) OVER rest = max(y) OVER rest THEN 0 ELSE regr_slope(y, x) OVER rest END AS slope
    FROM ($clean_rows) JOIN ($reliable_estimates) USING (product)
    WINDOW rest AS (PARTITION BY product ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT product, n, elasticity, min(slope) AS min_slope, max(slope) AS max_slope,
    min_slope < -10 OR max_slope > -0.05e0 AS fragile
FROM slopes
GROUP BY product, n, elasticity
