SELECT $summary_columns FROM ($estimate_elasticities)
