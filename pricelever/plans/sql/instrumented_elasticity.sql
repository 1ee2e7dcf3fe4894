SELECT product, count(*) AS n,
    CASE WHEN min(demand) = max(demand) THEN 0 ELSE regr_slope(y, x) END AS naive_elasticity,
    CASE
        WHEN regr_r2(x, z) < 1e-6 THEN NULL
        WHEN min(demand) = max(demand) THEN 0
        ELSE covar_pop(y, z) / covar_pop(x, z)
    END AS elasticity,
    least(regr_r2(x, z), 1) AS first_stage_r2,
    (n - 2) * first_stage_r2 < 10 * (1 - first_stage_r2) AS weak_instrument
FROM (SELECT *, ln(price) AS x, ln(demand) AS y, ln(unit_cost) AS z FROM ($observation_context))
WHERE unit_cost IS NOT NULL
GROUP BY product
HAVING n >= 12 AND count(DISTINCT price) >= 3 AND count(DISTINCT unit_cost) >= 2
