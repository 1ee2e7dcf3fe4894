WITH lists AS (
    SELECT card_id, list_name, TRY_CAST(json_extract(card, list_name) AS JSON[]) AS items
    FROM ($card_objects), (VALUES ('most_elastic'), ('least_elastic')) AS names(list_name)
    WHERE card_id IN (SELECT card_id FROM ($read_model_cards) WHERE status = 'ok')
),
entries AS (SELECT card_id, list_name, generate_subscripts(items, 1)::INT AS rank, unnest(items) AS entry FROM lists)
SELECT card_id, list_name, rank, entry ->> 'product' AS product,
    (entry ->> 'elasticity')::DOUBLE AS elasticity,
    (entry ->> '/ci95/0')::DOUBLE AS ci_low,
    (entry ->> '/ci95/1')::DOUBLE AS ci_high,
    (entry ->> 'r2')::DOUBLE AS r2,
    (entry ->> 'n')::BIGINT AS n,
    (entry ->> 'avg_price')::DOUBLE AS avg_price,
    (entry ->> 'avg_demand')::DOUBLE AS avg_demand,
    entry ->> 'category' AS category,
    (entry ->> 'well_fit')::BOOLEAN AS well_fit,
    (entry ->> 'elastic')::BOOLEAN AS elastic,
    (entry ->> 'reliable')::BOOLEAN AS reliable
FROM entries
