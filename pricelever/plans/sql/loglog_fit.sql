SELECT product, n,
    CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS elasticity,
    CASE WHEN 1 - exact_r2 <= 1e-9 THEN 0 ELSE se END AS stderr,
    CASE WHEN exact_r2 < 1e-9 THEN 0 ELSE exact_r2 END AS r2
FROM ($product_lines)
WHERE price_varies
