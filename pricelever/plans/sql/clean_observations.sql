SELECT obs_id, product, category, price, demand, x AS log_price, y AS log_demand FROM ($clean_rows)
