WITH stages AS (
    SELECT 'raw' AS stage, count(*) AS n_rows, count(DISTINCT product) AS n_products FROM price_observations
    UNION ALL
    SELECT 'complete', count(*), count(DISTINCT product) FROM ($parsed_observations)
    WHERE product IS NOT NULL AND price IS NOT NULL AND demand IS NOT NULL
    UNION ALL
    SELECT 'clean', count(*), count(DISTINCT product) FROM ($clean_rows)
    UNION ALL
    SELECT 'qualifying', count(*), count(DISTINCT product) FROM ($qualify_observations)
)
SELECT stage, n_rows, (SELECT count(*) FROM (DESCRIBE price_observations))::INT AS n_columns, n_products FROM stages
