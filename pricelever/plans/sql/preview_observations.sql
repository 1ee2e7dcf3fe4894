SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY obs_id)::INT AS rank,
    obs_id, product, category, price, demand
FROM (
    SELECT 'raw' AS stage, * FROM price_observations
    UNION ALL
    SELECT 'qualifying', * FROM price_observations WHERE obs_id IN (SELECT obs_id FROM ($qualify_observations))
)
QUALIFY rank <= 5
