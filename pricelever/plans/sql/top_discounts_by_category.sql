WITH gains AS (
    SELECT *, avg_price * avg_demand AS base_revenue, base_revenue * (pow(0.9e0, 1 + elasticity) - 1) AS revenue_gain
    FROM ($reliable_estimates)
    WHERE elasticity < -1
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue_gain DESC, product)::INT AS rank,
    product, elasticity, base_revenue, revenue_gain
FROM gains
QUALIFY rank <= 5
