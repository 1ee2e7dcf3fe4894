WITH requests AS (
    SELECT DISTINCT request_id, product, date_trunc('month', requested_at)::DATE AS snapshot_date,
        coalesce(price_change_pct, -0.1e0) AS price_change_pct
    FROM whatif_requests
),
panel AS (
    SELECT {product: product, day: snapshot_date} AS unit, category, price, demand
    FROM ($clean_rows) JOIN (SELECT DISTINCT product, snapshot_date FROM requests) USING (product)
    WHERE received_at < snapshot_date
),
scenarios AS (FROM requests LEFT JOIN ($fits) ON unit.product = requests.product AND unit.day = snapshot_date)
SELECT request_id, product, snapshot_date, price_change_pct, elasticity, reliable,
    new_price, demand_change_pct, revenue_change_pct
FROM ($outcomes)
