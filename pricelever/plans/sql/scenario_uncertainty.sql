SELECT product, elasticity,
    printf('%.1f', (0.9e0 * pow(0.9e0, ci_high) - 1) * 100)::DOUBLE + 0 AS revenue_low_pct,
    printf('%.1f', (0.9e0 * pow(0.9e0, elasticity) - 1) * 100)::DOUBLE + 0 AS revenue_change_pct,
    printf('%.1f', (0.9e0 * pow(0.9e0, ci_low) - 1) * 100)::DOUBLE + 0 AS revenue_high_pct,
    CASE WHEN ci_high < -1 THEN 'gain' WHEN ci_low > -1 THEN 'loss' ELSE 'uncertain' END AS verdict
FROM ($reliable_estimates)
