WITH runs AS (
    SELECT *, nullif(data_sha256, 'unknown') AS digest FROM ($read_model_cards)
    WHERE status = 'ok' AND dataset IS NOT NULL AND created_at IS NOT NULL
    QUALIFY card_id = min(card_id) OVER (PARTITION BY dataset, created_at)
)
SELECT card_id, dataset, created_at, reliable_products, median_reliable_elasticity,
    lag(card_id) OVER earlier AS previous_card_id,
    reliable_products - lag(reliable_products) OVER earlier AS reliable_change,
    printf('%.4f', median_reliable_elasticity - lag(median_reliable_elasticity) OVER earlier)::DOUBLE + 0
        AS median_change,
    digest <> lag(digest) OVER earlier AS data_changed
FROM runs
WINDOW earlier AS (PARTITION BY dataset ORDER BY created_at)
