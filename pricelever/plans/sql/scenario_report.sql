WITH scenarios AS (
    SELECT *, points::INT AS change_points, points / 100e0 AS price_change_pct
    FROM ($reliable_estimates), generate_series(-50, 20, 5) AS grid(points)
)
SELECT product, change_points, price_change_pct,
    CASE WHEN change_points < 0 THEN 'discount' ELSE 'increase' END AS direction,
    elasticity, ci_low, ci_high, r2, avg_price, classification, new_price, demand_change_pct, revenue_change_pct
FROM ($outcomes)
