SELECT product, elasticity, avg_price * avg_demand AS base_revenue,
    greatest(ceil(2 * var_samp(demand) / pow(avg(demand) * 0.5e0 * ln(0.9e0), 2)), 2)::BIGINT AS readings_per_arm
FROM ($estimate_elasticities) ANTI JOIN ($settled_tests) USING (product) JOIN ($clean_rows) USING (product)
WHERE NOT reliable
GROUP BY product, elasticity, base_revenue
