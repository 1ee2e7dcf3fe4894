SELECT product, elasticity,
    CASE sign(change_points) WHEN -1 THEN 'discount' WHEN 0 THEN 'hold' ELSE 'raise' END AS advice,
    change_points, new_price, demand_change_pct, revenue_change_pct
FROM ($scenario_report) JOIN ($product_support) USING (product)
WHERE change_points = 0 OR new_price BETWEEN min_price AND max_price
QUALIFY row_number() OVER (PARTITION BY product ORDER BY revenue_change_pct DESC, abs(change_points), change_points) = 1
