SELECT plan_id, product, line_id, price_change_pct, submitted_at,
    count(DISTINCT line_id) OVER (PARTITION BY plan_id, product) AS n_versions
FROM price_plans
WHERE product IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plan_id, product ORDER BY submitted_at DESC, line_id DESC) = 1
