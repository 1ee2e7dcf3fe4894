SELECT product, n_raw, coalesce(n, 0) AS n_clean,
    CASE
        WHEN n IS NULL THEN 'no_clean_rows'
        WHEN n < 12 THEN 'too_few_rows'
        WHEN n_prices < 3 OR NOT price_varies THEN 'too_few_prices'
        WHEN exact_r2 < 0.05e0 THEN 'poor_fit'
        WHEN slope > 0 THEN 'positive'
        WHEN slope > -0.05e0 THEN 'too_flat'
        WHEN slope < -10 THEN 'too_steep'
        ELSE 'reliable'
    END AS verdict
FROM (SELECT product, count(*) AS n_raw FROM price_observations WHERE product IS NOT NULL GROUP BY product)
LEFT JOIN ($product_lines) USING (product)
