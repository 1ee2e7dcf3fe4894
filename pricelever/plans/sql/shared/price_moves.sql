WITH fresh AS (
    FROM ($clean_rows) WHERE merchant IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY product, merchant ORDER BY received_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
steps AS (
    SELECT obs_id, product, merchant, lag(price) OVER offer AS old_price, price AS new_price,
        lag(demand) OVER offer AS old_demand, demand AS new_demand, lag(received_at) OVER offer AS old_received_at
    FROM fresh
    WINDOW offer AS (PARTITION BY product, merchant ORDER BY received_at, obs_id)
)
SELECT *, new_price / old_price - 1 AS price_change_pct, (new_demand / old_demand - 1) * 100 AS demand_change_pct
FROM steps
WHERE new_price <> old_price
