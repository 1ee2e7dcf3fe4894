SELECT obs_id, product, observed_at, price, demand,
    EXISTS (
        FROM promotions AS p
        WHERE p.product = o.product AND p.starts_at <= o.observed_at
            AND (p.ends_at IS NULL OR p.ends_at > o.observed_at)
    ) AS on_promo,
    (
        SELECT c.unit_cost FROM unit_costs AS c
        WHERE c.product = o.product AND c.valid_from <= o.observed_at AND isfinite(c.unit_cost) AND c.unit_cost > 0
        ORDER BY c.valid_from DESC, c.cost_id DESC
        LIMIT 1
    ) AS unit_cost
FROM ($clean_rows) AS o
WHERE observed_at IS NOT NULL
