WITH periods AS (
    SELECT product, starts_at, coalesce(ends_at, 'infinity'::TIMESTAMP) AS closes FROM promotions WHERE closes > starts_at
),
openings AS (
    SELECT DISTINCT product, starts_at FROM periods AS p
    WHERE NOT EXISTS (FROM periods AS q WHERE q.product = p.product AND q.starts_at < p.starts_at AND q.closes >= p.starts_at)
),
closings AS (
    SELECT product, closes FROM periods AS p
    WHERE NOT EXISTS (FROM periods AS q WHERE q.product = p.product AND q.starts_at <= p.closes AND q.closes > p.closes)
),
episodes AS (
    SELECT product AS promoted, starts_at, min(closes) AS closes
    FROM openings JOIN closings USING (product)
    WHERE closings.closes > starts_at
    GROUP BY ALL
),
placed AS (
    SELECT product, fitted.category, date_trunc('month', observed_at) AS month, starts_at, closes,
        x - avg(x) FILTER (starts_at IS NULL) OVER (PARTITION BY product) AS dx,
        y - avg(y) FILTER (starts_at IS NULL) OVER (PARTITION BY product) AS dy
    FROM ($clean_rows)
    JOIN ($estimate_elasticities) AS fitted USING (product)
    LEFT JOIN episodes ON promoted = product AND starts_at <= observed_at AND observed_at < closes
    WHERE observed_at IS NOT NULL
),
net AS (
    SELECT product, starts_at, closes,
        dx - coalesce(avg(dx) FILTER (starts_at IS NULL) OVER (PARTITION BY category, month), 0) AS x,
        dy - coalesce(avg(dy) FILTER (starts_at IS NULL) OVER (PARTITION BY category, month), 0) AS y
    FROM placed
)
SELECT product, starts_at, nullif(closes, 'infinity'::TIMESTAMP) AS ends_at, count(*) AS n,
    (exp(avg(x)) - 1) * 100 AS price_lift_pct, (exp(avg(y)) - 1) * 100 AS demand_lift_pct,
    (exp(avg(x + y)) - 1) * 100 AS revenue_lift_pct
FROM net
WHERE starts_at IS NOT NULL
GROUP BY product, starts_at, closes
