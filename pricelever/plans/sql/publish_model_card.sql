WITH reliable_products AS ($reliable_estimates),
lists AS (
    (SELECT 'most_elastic' AS list_name, * FROM reliable_products ORDER BY elasticity, product LIMIT 5)
    UNION ALL
    (SELECT 'least_elastic', * FROM reliable_products ORDER BY elasticity DESC, product DESC LIMIT 5)
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY elasticity, product)::INT AS rank,
    * EXCLUDE (list_name)
FROM lists
