WITH RECURSIVE fitted AS MATERIALIZED (SELECT product FROM ($estimate_elasticities)),
readings AS MATERIALIZED (
    SELECT DISTINCT product, observed_at, price, demand
    FROM ($clean_rows) SEMI JOIN fitted USING (product)
    WHERE observed_at IS NOT NULL
),
sizes AS (SELECT product, count(observed_at) AS n_readings FROM fitted LEFT JOIN readings USING (product) GROUP BY ALL),
sized AS (FROM readings JOIN sizes USING (product)),
links AS MATERIALIZED (
    SELECT one.product AS member, other.product AS neighbour
    FROM sized AS one JOIN sized AS other USING (observed_at, price, demand)
    GROUP BY one.product, other.product, one.n_readings, other.n_readings
    HAVING 5 * count(*) >= 4 * (one.n_readings + other.n_readings - count(*))
),
reached AS (
    SELECT product, product AS member FROM sizes
    UNION
    SELECT product, neighbour FROM reached JOIN links USING (member)
)
SELECT own.product, own.n_readings, count(*) AS group_size,
    first(member ORDER BY fellow.n_readings DESC, member) AS kept_product
FROM sizes AS own JOIN reached USING (product) JOIN sizes AS fellow ON fellow.product = member
GROUP BY ALL
