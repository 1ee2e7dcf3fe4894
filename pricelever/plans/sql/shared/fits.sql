-- The published estimate of each `unit` of `panel` that has enough data.
SELECT unit, elasticity, ci_low, ci_high, r2, n, avg_price, avg_demand, category, well_fit, elastic, reliable
FROM ($rounded_lines)
WHERE qualifies
