SELECT product, unit_cost FROM unit_costs WHERE isfinite(unit_cost) AND unit_cost > 0
QUALIFY row_number() OVER (PARTITION BY product ORDER BY valid_from DESC, cost_id DESC) = 1
