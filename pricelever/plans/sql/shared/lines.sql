-- The least-squares line of each `unit` of `panel(unit, category, price, demand)`, in two passes.
WITH centred AS (
    SELECT unit, price, demand,
        ln(price) - avg(ln(price)) OVER (PARTITION BY unit) AS dx,
        ln(demand) - avg(ln(demand)) OVER (PARTITION BY unit) AS dy
    FROM panel
),
sums AS (
    SELECT unit, count(*) AS n, count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
        max(ln(price)) > min(ln(price)) AS price_varies, min(demand) = max(demand) AS flat,
        avg(ln(price)) AS mean_x, avg(ln(demand)) AS mean_y,
        sum(dx * dx) AS sxx, sum(dy * dy) AS syy, sum(dx * dy) AS sxy,
        sum(price::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE / count(*) AS mean_price,
        sum(demand::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE / count(*) AS mean_demand
    FROM centred
    GROUP BY unit
),
usual AS (
    SELECT unit, category FROM panel WHERE category IS NOT NULL GROUP BY unit, category
    QUALIFY row_number() OVER (PARTITION BY unit ORDER BY count(*) DESC, category) = 1
)
SELECT sums.*, coalesce(usual.category, '') AS category, n >= 12 AND n_prices >= 3 AS qualifies,
    CASE WHEN flat THEN 0 ELSE sxy / sxx END AS slope,
    CASE WHEN flat THEN 0 ELSE least(sxy * sxy / (sxx * syy), 1) END AS exact_r2,
    CASE WHEN flat OR n <= 2 OR NOT price_varies THEN 0 ELSE sqrt((1 - exact_r2) * syy / sxx / (n - 2)) END AS se
FROM sums LEFT JOIN usual USING (unit)
