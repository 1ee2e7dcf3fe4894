SELECT *, ln(price) AS x, ln(demand) AS y FROM ($parsed_observations) WHERE is_clean
