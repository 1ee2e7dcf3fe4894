WITH overall AS (SELECT product, elasticity AS overall_elasticity FROM ($estimate_elasticities)),
panel AS (
    SELECT {product: product, merchant: merchant} AS unit, category, price, demand
    FROM ($clean_rows)
    WHERE merchant IS NOT NULL
)
SELECT overall.product, unit.merchant AS merchant, n, elasticity, ci_low, ci_high, r2, reliable, overall_elasticity
FROM ($fits) JOIN overall ON overall.product = unit.product
