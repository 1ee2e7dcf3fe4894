SELECT obs_id, product, price_text, demand_text, price, demand,
    CASE
        WHEN product IS NULL THEN 'missing_product'
        WHEN price IS NULL THEN 'missing_price'
        WHEN demand IS NULL THEN 'missing_demand'
        WHEN price <= 0 THEN 'nonpositive_price'
        WHEN demand <= 0 THEN 'nonpositive_demand'
    END AS reason
FROM ($parsed_observations)
WHERE NOT is_clean
