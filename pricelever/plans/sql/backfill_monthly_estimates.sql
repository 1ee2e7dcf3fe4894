WITH snapshots AS (SELECT DISTINCT last_day(received_at) + 1 AS day FROM price_observations),
panel AS (
    SELECT {product: product, day: day} AS unit, category, price, demand
    FROM ($clean_rows) JOIN snapshots ON received_at < day
)
SELECT unit.day AS snapshot_date, unit.product AS product, * EXCLUDE (unit) FROM ($fits)
