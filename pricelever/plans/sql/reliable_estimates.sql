FROM ($estimate_elasticities) WHERE reliable
