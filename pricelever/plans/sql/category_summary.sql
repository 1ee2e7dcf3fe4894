SELECT category, $summary_columns FROM ($estimate_elasticities) GROUP BY category
