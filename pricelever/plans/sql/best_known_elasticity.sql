WITH observed AS (SELECT product, elasticity FROM ($reliable_estimates)),
families AS (
    SELECT family_id, median(elasticity) AS middle FROM observed JOIN product_catalog USING (product) GROUP BY family_id
),
sources AS (
    SELECT 1 AS strength, 'price_tests' AS evidence, product, elasticity FROM ($settled_tests)
    UNION ALL SELECT 2, 'observations', product, elasticity FROM observed
    UNION ALL SELECT 3, 'family', product, middle FROM product_catalog JOIN families USING (family_id)
    UNION ALL SELECT 4, 'none', product, NULL FROM product_catalog
)
SELECT product, evidence, elasticity, elasticity BETWEEN -10 AND -0.05e0 AS plausible
FROM sources SEMI JOIN product_catalog USING (product)
QUALIFY strength = min(strength) OVER (PARTITION BY product)
