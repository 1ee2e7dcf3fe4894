WITH plan_lines AS (
    SELECT *, reliable AND price_change_pct BETWEEN -0.5e0 AND 0.2e0 AS used, avg_price * avg_demand AS base
    FROM ($current_price_plans) LEFT JOIN ($estimate_elasticities) USING (product)
)
SELECT plan_id, count(*) AS n_lines, count(*) FILTER (used) AS n_used,
    sum(CASE WHEN used THEN base ELSE 0 END) AS base_revenue,
    sum(CASE WHEN used THEN base * pow(1 + price_change_pct, 1 + elasticity) ELSE 0 END) AS new_revenue,
    (new_revenue / nullif(base_revenue, 0) - 1) * 100 AS revenue_change_pct
FROM plan_lines
GROUP BY plan_id
