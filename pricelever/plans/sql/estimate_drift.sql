WITH panel AS (
    SELECT {product: product, later: observed_at >= DATE '2025-01-01'} AS unit, category, price, demand
    FROM ($clean_rows)
    WHERE observed_at IS NOT NULL
),
periods AS (SELECT unit.product AS product, unit.later AS later, * FROM ($rounded_lines) WHERE qualifies)
SELECT product, a.elasticity AS elasticity_before, b.elasticity AS elasticity_after,
    a.reliable AS reliable_before, b.reliable AS reliable_after,
    CASE
        WHEN a.n IS NULL THEN 'new'
        WHEN b.n IS NULL THEN 'gone'
        WHEN abs(a.slope - b.slope) > greatest(1.960201239890626e0 * sqrt(a.se * a.se + b.se * b.se), 1e-9)
            THEN 'shifted'
        ELSE 'stable'
    END AS status
FROM (FROM periods WHERE NOT later) AS a FULL JOIN (FROM periods WHERE later) AS b USING (product)
