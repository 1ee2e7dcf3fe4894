WITH dated AS (SELECT *, date_trunc('month', observed_at)::DATE AS month FROM ($clean_rows)),
panel AS (
    SELECT {product: product, day: month_start} AS unit, category, price, demand
    FROM dated JOIN (SELECT DISTINCT product, month AS month_start FROM dated) USING (product)
    WHERE date_diff('month', month, month_start) BETWEEN 0 AND 5
)
SELECT unit.product AS product, unit.day AS month_start, n, elasticity, ci_low, ci_high, r2, reliable FROM ($fits)
