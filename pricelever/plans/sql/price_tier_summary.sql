WITH tiered AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY avg_price, product) - 1) // count(*) OVER () + 1)::INT AS tier
    FROM ($estimate_elasticities)
)
SELECT tier, min(avg_price) AS min_price, max(avg_price) AS max_price, $summary_columns FROM tiered GROUP BY tier
