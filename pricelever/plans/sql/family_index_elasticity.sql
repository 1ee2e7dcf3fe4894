WITH covered AS MATERIALIZED (
    SELECT product, family_id, count(*) OVER (PARTITION BY family_id) - 1 AS n_rivals
    FROM product_catalog SEMI JOIN ($estimate_elasticities) USING (product)
    WHERE family_id IS NOT NULL
),
means AS (
    SELECT product, family_id, n_rivals, date_trunc('month', observed_at) AS month, avg(x) AS x, avg(y) AS y
    FROM ($clean_rows) JOIN covered USING (product)
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
),
months AS MATERIALIZED (SELECT *, x - avg(x) OVER (PARTITION BY product) AS relative FROM means),
indexed AS (
    SELECT own.product, family_id, own.n_rivals, month, own.x, own.y, avg(other.relative) AS z
    FROM months AS own JOIN months AS other USING (family_id, month)
    WHERE own.product <> other.product
    GROUP BY ALL
),
sums AS (
    SELECT product, family_id, n_rivals, count(*) AS n_months, var_pop(x) AS xx, var_pop(z) AS zz,
        covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy
    FROM indexed
    GROUP BY product, family_id, n_rivals
    HAVING count(*) >= 12 AND max(x) - min(x) >= 0.01e0 AND max(z) - min(z) >= 0.01e0 AND regr_r2(x, z) <= 0.99e0
),
slopes AS (
    SELECT *, (xy - xz * zy / zz) / (xx - xz * xz / zz) AS on_own, (zy - xz * xy / xx) / (zz - xz * xz / xx) AS on_index
    FROM sums
)
SELECT product, family_id, n_rivals, n_months,
    if(abs(on_own) < 1e-9, 0, on_own) AS own_elasticity, if(abs(on_index) < 1e-9, 0, on_index) AS cross_elasticity
FROM slopes
