WITH scenarios AS (FROM price_plans JOIN ($estimate_elasticities) USING (product))
SELECT line_id, plan_id, product, price_change_pct, elasticity, classification,
    new_price, demand_change_pct, revenue_change_pct
FROM ($outcomes)
