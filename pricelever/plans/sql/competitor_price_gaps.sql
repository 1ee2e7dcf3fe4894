WITH quotes AS (
    SELECT product, merchant, observed_at::DATE AS quote_date, price
    FROM ($clean_rows)
    WHERE merchant IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product, merchant, quote_date ORDER BY observed_at DESC, obs_id DESC) = 1
),
rivals AS (
    SELECT own.*, other.merchant AS rival, other.price AS rival_price
    FROM quotes AS own LEFT JOIN quotes AS other ON other.product = own.product AND other.merchant <> own.merchant
        AND other.quote_date BETWEEN own.quote_date - 30 AND own.quote_date
    QUALIFY row_number() OVER (
        PARTITION BY own.product, own.merchant, own.quote_date, other.merchant ORDER BY other.quote_date DESC
    ) = 1
)
SELECT product, merchant, quote_date, price, count(rival) AS n_competitors,
    count(*) FILTER (rival_price < price) AS n_cheaper, min(rival_price) AS lowest_price,
    first(rival ORDER BY rival_price, rival) AS lowest_merchant,
    nullif((price / min(rival_price) - 1) * 100, 'inf') AS gap_pct
FROM rivals
GROUP BY product, merchant, quote_date, price
