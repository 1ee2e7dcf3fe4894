-- The rows of `scenarios`, which hold an estimate and a price_change_pct, with their outcome.
WITH exact AS (
    SELECT *,
        CASE WHEN 1 + price_change_pct <= 0 THEN 1e-6 ELSE 1 + price_change_pct END AS ratio,
        avg_price * ratio AS exact_price,
        (pow(ratio, elasticity) - 1) * 100 AS exact_demand,
        (ratio * pow(ratio, elasticity) - 1) * 100 AS exact_revenue,
        isfinite(price_change_pct) AND isfinite(exact_price)
            AND isfinite(exact_demand) AND isfinite(exact_revenue) AS usable
    FROM scenarios
)
SELECT *,
    CASE elastic WHEN true THEN 'elastic' WHEN false THEN 'inelastic' END AS classification,
    CASE WHEN usable THEN printf('%.2f', exact_price)::DOUBLE END AS new_price,
    CASE WHEN usable THEN printf('%.1f', exact_demand)::DOUBLE + 0 END AS demand_change_pct,
    CASE WHEN usable THEN printf('%.1f', exact_revenue)::DOUBLE + 0 END AS revenue_change_pct
FROM exact
