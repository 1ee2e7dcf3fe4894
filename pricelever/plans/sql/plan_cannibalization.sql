WITH members AS MATERIALIZED (
    SELECT product, listed.family_id, elasticity, avg_price * avg_demand AS base, n_rivals, cross_elasticity
    FROM ($reliable_estimates)
    LEFT JOIN product_catalog AS listed USING (product)
    LEFT JOIN ($family_index_elasticity) USING (product)
),
used AS MATERIALIZED (
    SELECT plan_id, product, family_id, base, 1 + price_change_pct AS ratio, base * pow(ratio, 1 + elasticity) AS own
    FROM ($current_price_plans) JOIN members USING (product)
    WHERE price_change_pct BETWEEN -0.5e0 AND 0.2e0
),
factors AS (
    SELECT plan_id, members.product, members.base, pow(exp(sum(ln(ratio)) / n_rivals), cross_elasticity) AS factor
    FROM members JOIN used USING (family_id)
    WHERE members.product <> used.product AND cross_elasticity BETWEEN 0.05e0 AND 10
    GROUP BY plan_id, members.product, members.base, n_rivals, cross_elasticity
),
spillovers AS (
    SELECT plan_id, sum(coalesce(own, factors.base) * (factor - 1)) AS gain
    FROM factors LEFT JOIN used USING (plan_id, product)
    GROUP BY plan_id
)
SELECT plan_id, count(*) AS n_used, sum(own - base) AS own_gain, coalesce(any_value(gain), 0) AS cross_gain,
    own_gain + cross_gain AS net_gain
FROM used LEFT JOIN spillovers USING (plan_id)
GROUP BY plan_id
