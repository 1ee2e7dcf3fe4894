WITH mentions AS (
    SELECT product, request_id FROM whatif_requests UNION ALL BY NAME SELECT product, line_id FROM price_plans
)
SELECT product, count(DISTINCT request_id) AS n_requests, count(DISTINCT line_id) AS n_plan_lines,
    coalesce(verdict, 'never_observed') AS reason
FROM mentions ANTI JOIN ($estimate_elasticities) USING (product) LEFT JOIN ($product_verdicts) USING (product)
WHERE product IS NOT NULL
GROUP BY product, verdict
