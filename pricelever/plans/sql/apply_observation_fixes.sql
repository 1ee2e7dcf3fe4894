WITH winners AS (
    FROM observation_fixes WHERE obs_id IS NOT NULL AND fix_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT obs_id, product, category, price, demand, merchant, observed_at, NULL::BIGINT AS fix_id
FROM price_observations ANTI JOIN winners USING (obs_id)
UNION ALL
SELECT obs_id, fix.product, fix.category, fix.price, fix.demand, merchant, observed_at, fix_id
FROM winners AS fix LEFT JOIN price_observations USING (obs_id)
WHERE fix_kind = 'upsert'
