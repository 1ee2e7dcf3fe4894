WITH sums AS (
    SELECT category, count(*) AS n_products, sum(n)::BIGINT AS n, bool_and(flat) AS flat,
        sum(sxx) AS sxx, sum(syy) AS syy, sum(sxy) AS sxy
    FROM ($product_fits)
    GROUP BY category
),
shared AS (SELECT *, CASE WHEN flat THEN 0 ELSE least(sxy * sxy / (sxx * syy), 1) END AS r2 FROM sums)
SELECT category, n_products, n, CASE WHEN flat THEN 0 ELSE sxy / sxx END AS elasticity,
    CASE WHEN flat THEN 0 ELSE sqrt((1 - r2) * syy / sxx / (n - n_products - 1)) END AS stderr, r2
FROM shared
