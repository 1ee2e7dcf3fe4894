WITH scenarios AS (SELECT *, -0.1e0 AS price_change_pct FROM ($reliable_estimates))
SELECT row_number() OVER (ORDER BY revenue_change_pct DESC, product) AS rank, product, category, elasticity,
    avg_price, classification, new_price, demand_change_pct, revenue_change_pct
FROM ($outcomes)
