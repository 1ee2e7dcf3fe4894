SELECT obs_id, product, merchant, price, demand,
    price / exp(avg(x) OVER rest) AS price_ratio, demand / exp(avg(y) OVER rest) AS demand_ratio,
    CASE
        WHEN price_ratio NOT BETWEEN 0.2e0 AND 5 THEN 'price_off_scale'
        WHEN demand_ratio > 15 THEN 'demand_burst'
    END AS reason
FROM ($clean_rows)
WINDOW rest AS (PARTITION BY product ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER (PARTITION BY product) >= 12 AND reason IS NOT NULL
