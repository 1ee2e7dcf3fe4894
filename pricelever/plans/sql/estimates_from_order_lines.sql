WITH panel AS (
    SELECT l_partkey::VARCHAR AS unit, p_type AS category,
        l_extendedprice * (1 - l_discount) / l_quantity AS price, l_quantity AS demand
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
    WHERE l_partkey IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(demand) AND demand > 0
)
SELECT * RENAME (unit AS product) FROM ($fits)
