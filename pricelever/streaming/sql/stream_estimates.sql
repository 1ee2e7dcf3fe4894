FROM ($estimate_elasticities)
