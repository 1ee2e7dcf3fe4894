SELECT product, weighted_avg(elasticity, 1 / (stderr * stderr)) AS elasticity
FROM ($price_test_elasticity)
WHERE stderr >= 1e-9
GROUP BY product
HAVING 1 / sqrt(sum(1 / (stderr * stderr))) <= 0.5e0
