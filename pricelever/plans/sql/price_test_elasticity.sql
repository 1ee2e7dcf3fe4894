WITH arms AS (
    SELECT test_id, product, arm, count(*) AS n, avg(price) AS mean_price, avg(demand) AS mean_demand,
        var_samp(demand) / n / pow(mean_demand, 2) AS noise
    FROM (SELECT DISTINCT * FROM price_tests)
    WHERE isfinite(price) AND price > 0 AND demand >= 0
    GROUP BY test_id, product, arm
    HAVING n >= 2
),
tests AS (
    SELECT test_id, product, c.n AS n_control, t.n AS n_treatment, c.noise + t.noise AS total_noise,
        ln(t.mean_price / c.mean_price) AS gap, t.mean_demand / c.mean_demand AS lift,
        abs(gap) >= 1e-6 AND c.mean_demand > 0 AND t.mean_demand > 0 AS readable
    FROM arms AS c JOIN arms AS t USING (test_id, product)
    WHERE c.arm = 'control' AND t.arm = 'treatment'
)
SELECT test_id, product, n_control, n_treatment,
    CASE WHEN readable THEN ln(lift) / gap END AS elasticity,
    CASE WHEN readable THEN sqrt(total_noise) / abs(gap) END AS stderr,
    estimates.elasticity AS observed_elasticity
FROM tests LEFT JOIN ($estimate_elasticities) AS estimates USING (product)
