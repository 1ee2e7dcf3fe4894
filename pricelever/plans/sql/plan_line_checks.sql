WITH scenarios AS (FROM ($current_price_plans) LEFT JOIN ($product_fits) USING (product))
SELECT plan_id, product, line_id,
    CASE
        WHEN price_change_pct IS NULL OR NOT isfinite(price_change_pct) THEN 'bad_change'
        WHEN price_change_pct NOT BETWEEN -0.5e0 AND 0.2e0 THEN 'out_of_range'
        WHEN elasticity IS NULL THEN 'no_estimate'
        WHEN NOT reliable THEN 'unreliable'
        WHEN new_price NOT BETWEEN min_price AND max_price THEN 'extrapolated'
        ELSE 'ok'
    END AS status
FROM ($outcomes)
