WITH scenarios AS (
    SELECT *, CASE step WHEN 59 THEN 0.2e0 ELSE step * (0.7e0 / 59) - 0.5e0 END AS price_change_pct
    FROM ($reliable_estimates), range(60) AS grid(step)
)
SELECT product, step::INT AS step, price_change_pct, revenue_change_pct FROM ($outcomes)
