WITH products AS (SELECT product, elasticity, avg_price * avg_demand AS base FROM ($reliable_estimates)),
losses AS (
    SELECT rival AS product, count(*) AS substitutes, sum(base * (1 - pow(0.9e0, cross_elasticity))) AS loss
    FROM ($cross_price_effects) JOIN products USING (product)
    WHERE cross_elasticity BETWEEN 0.05e0 AND 10
    GROUP BY rival
)
SELECT product, base * (pow(0.9e0, 1 + elasticity) - 1) AS own_gain, coalesce(substitutes, 0) AS n_substitutes,
    coalesce(loss, 0) AS substitute_loss, own_gain - substitute_loss AS net_gain
FROM products LEFT JOIN losses USING (product)
