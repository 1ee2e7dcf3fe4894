SELECT product, row_number() OVER (ORDER BY product) AS rank_all,
    CASE WHEN reliable THEN row_number() OVER (PARTITION BY reliable ORDER BY product) END AS rank_reliable
FROM ($estimate_elasticities)
