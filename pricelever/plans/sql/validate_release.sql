WITH scenarios AS (SELECT *, -0.1e0 AS price_change_pct FROM ($reliable_estimates)),
checks AS (
    SELECT 'qualification' AS check_name, count(*) AS n_checked, count(*) FILTER (qualifies) AS n_passed
    FROM ($estimate_elasticities) LEFT JOIN ($product_support) USING (product)
    UNION ALL
    SELECT 'reliable_bounds', count(*), count(*) FILTER (elasticity BETWEEN -10 AND -0.05e0 AND r2 >= 0.05e0)
    FROM scenarios
    UNION ALL
    SELECT 'discount_lifts_demand', count(*), count(*) FILTER (demand_change_pct > 0) FROM ($outcomes)
    UNION ALL
    SELECT 'summary', count(*), count(*) FILTER (reliable_products >= 1 AND median_reliable_elasticity < 0)
    FROM ($catalogue_summary)
)
SELECT check_name, n_checked, n_checked - n_passed AS n_failed, n_checked > 0 AND n_failed = 0 AS passed FROM checks
