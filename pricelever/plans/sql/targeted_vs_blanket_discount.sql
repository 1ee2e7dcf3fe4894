WITH revenues AS (
    SELECT category, elastic, avg_price * avg_demand AS base, base * pow(0.9e0, 1 + elasticity) AS discounted
    FROM ($reliable_estimates)
)
SELECT CASE grouping(category) WHEN 0 THEN 'category' ELSE 'total' END AS scope, category,
    count(*) AS n_products, count(*) FILTER (elastic) AS n_targeted,
    coalesce(sum(base), 0) AS base_revenue, coalesce(sum(discounted), 0) AS blanket_revenue,
    coalesce(sum(CASE WHEN elastic THEN discounted ELSE base END), 0) AS targeted_revenue
FROM revenues
GROUP BY ROLLUP (category)
