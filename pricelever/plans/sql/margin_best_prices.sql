WITH choices AS (
    SELECT product, unit_cost, points::INT AS change_points, avg_price * (1 + points / 100e0) AS new_price,
        (avg_price - unit_cost) * avg_demand AS base_margin,
        (new_price - unit_cost) * avg_demand * pow(1 + points / 100e0, elasticity) AS best_margin
    FROM ($reliable_estimates) JOIN ($current_costs) USING (product), generate_series(-50, 20, 5) AS grid(points)
)
FROM choices
QUALIFY row_number() OVER (PARTITION BY product ORDER BY best_margin DESC, abs(change_points), change_points) = 1
