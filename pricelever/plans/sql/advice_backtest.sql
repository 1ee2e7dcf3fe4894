WITH moves AS (
    SELECT product, date_trunc('month', old_received_at)::DATE AS snapshot_date,
        CASE WHEN new_price < old_price THEN 'discount' ELSE 'increase' END AS direction,
        ln(new_price / old_price) AS step, step + ln(new_demand) - ln(old_demand) AS actual
    FROM ($price_moves)
    WHERE price_change_pct BETWEEN -0.5e0 AND 0.2e0
)
SELECT snapshot_date, reliable, elastic, direction, count(*) AS n_moves, count(*) FILTER (actual > 1e-9) AS n_gained,
    nullif((exp(avg((1 + elasticity) * step)) - 1) * 100, 'inf') AS predicted_revenue_pct,
    nullif((exp(avg(actual)) - 1) * 100, 'inf') AS actual_revenue_pct
FROM moves JOIN ($backfill_monthly_estimates) USING (product, snapshot_date)
GROUP BY ALL
