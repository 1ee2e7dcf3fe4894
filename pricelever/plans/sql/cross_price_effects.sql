WITH months AS MATERIALIZED (
    SELECT product, family_id, date_trunc('month', observed_at) AS month, avg(x) AS x, avg(y) AS y
    FROM ($clean_rows) JOIN product_catalog USING (product) SEMI JOIN ($estimate_elasticities) USING (product)
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT own.product, other.product AS rival, family_id, count(*) AS n_months,
        var_pop(own.x) AS xx, var_pop(other.x) AS zz, covar_pop(own.x, other.x) AS xz,
        covar_pop(own.x, own.y) AS xy, covar_pop(other.x, own.y) AS zy
    FROM months AS own JOIN months AS other USING (family_id, month)
    WHERE own.product <> other.product
    GROUP BY own.product, other.product, family_id
    HAVING count(*) >= 12 AND max(own.x) - min(own.x) >= 0.01e0 AND max(other.x) - min(other.x) >= 0.01e0
        AND regr_r2(own.x, other.x) <= 0.99e0
),
slopes AS (
    SELECT *, (xy - xz * zy / zz) / (xx - xz * xz / zz) AS on_own, (zy - xz * xy / xx) / (zz - xz * xz / xx) AS on_rival
    FROM pairs
)
SELECT product, rival, family_id, n_months,
    if(abs(on_own) < 1e-9, 0, on_own) AS own_elasticity, if(abs(on_rival) < 1e-9, 0, on_rival) AS cross_elasticity
FROM slopes
