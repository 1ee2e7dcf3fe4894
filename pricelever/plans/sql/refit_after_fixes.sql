WITH earlier AS ($estimate_elasticities),
raw AS ($apply_observation_fixes),
panel AS (SELECT product AS unit, category, price, demand FROM ($parsed_rows) WHERE is_clean),
later AS (SELECT * RENAME (unit AS product) FROM ($fits))
SELECT product,
    CASE WHEN earlier.n IS NULL THEN 'insert' WHEN later.n IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    earlier.n AS old_n, later.n AS new_n, earlier.elasticity AS old_elasticity, later.elasticity AS new_elasticity,
    earlier.reliable AS old_reliable, later.reliable AS new_reliable
FROM earlier FULL JOIN later USING (product)
WHERE product NOT IN (SELECT product FROM (FROM earlier INTERSECT FROM later))
