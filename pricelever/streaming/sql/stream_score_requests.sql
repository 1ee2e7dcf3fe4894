WITH requests AS (
    SELECT DISTINCT request_id, product, coalesce(price_change_pct, -0.1e0) AS price_change_pct FROM whatif_requests
),
scenarios AS (FROM requests LEFT JOIN ($estimate_elasticities) USING (product))
SELECT request_id, product, price_change_pct,
    CASE WHEN n IS NULL THEN 'unknown_product' WHEN new_price IS NULL THEN 'bad_change' ELSE 'scored' END AS status,
    reliable, elasticity, classification, new_price, demand_change_pct, revenue_change_pct
FROM ($outcomes)
