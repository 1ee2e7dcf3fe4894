SELECT * EXCLUDE (qualifies) FROM ($prepare_observations) WHERE qualifies
