SELECT card_id,
    CASE
        WHEN card IS NULL THEN 'unreadable'
        WHEN (card -> 'schema_version')::VARCHAR = '"1.0"' THEN 'ok'
        ELSE 'other_version'
    END AS status,
    card ->> 'schema_version' AS schema_version,
    card ->> 'created_at' AS created_at,
    card ->> 'dataset' AS dataset,
    card ->> 'data_sha256' AS data_sha256,
    card ->> 'problem' AS problem,
    TRY_CAST(card ->> '/summary/total_products' AS BIGINT) AS total_products,
    TRY_CAST(card ->> '/summary/well_fit_products' AS BIGINT) AS well_fit_products,
    TRY_CAST(card ->> '/summary/reliable_products' AS BIGINT) AS reliable_products,
    TRY_CAST(card ->> '/summary/pct_negative_sign' AS DOUBLE) AS pct_negative_sign,
    TRY_CAST(card ->> '/summary/median_reliable_elasticity' AS DOUBLE) AS median_reliable_elasticity,
    TRY_CAST(card ->> '/summary/pct_elastic_among_reliable' AS DOUBLE) AS pct_elastic_among_reliable
FROM ($card_objects)
