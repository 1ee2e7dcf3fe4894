SELECT obs_id, product, category, price, demand, merchant, observed_at, received_at,
    count(*) OVER same >= 12 AND count(DISTINCT price) OVER same >= 3 AS qualifies
FROM ($clean_rows)
WINDOW same AS (PARTITION BY product)
