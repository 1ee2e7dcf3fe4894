SELECT *,
    printf('%.4f', slope)::DOUBLE + 0 AS elasticity,
    printf('%.4f', slope - 1.960201239890626e0 * se)::DOUBLE + 0 AS ci_low,
    printf('%.4f', slope + 1.960201239890626e0 * se)::DOUBLE + 0 AS ci_high,
    printf('%.4f', exact_r2)::DOUBLE AS r2,
    printf('%.2f', mean_price)::DOUBLE AS avg_price,
    printf('%.2f', mean_demand)::DOUBLE AS avg_demand,
    exact_r2 >= 0.05e0 AS well_fit,
    abs(slope) > 1 AS elastic,
    well_fit AND slope BETWEEN -10 AND -0.05e0 AS reliable
FROM ($lines)
WHERE price_varies
