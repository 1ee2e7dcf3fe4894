FROM ($estimate_elasticities)
JOIN (SELECT product, date_trunc('quarter', max(received_at))::DATE AS last_batch FROM ($clean_rows) GROUP BY product)
    USING (product)
