-- The rows of `raw` with price and demand as numbers, null where the text is no finite numeral.
WITH cast_rows AS (
    SELECT * RENAME (price AS price_text, demand AS demand_text),
        CASE WHEN regexp_full_match(price, $numeral) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price_value,
        CASE WHEN regexp_full_match(demand, $numeral) THEN TRY_CAST(trim(demand) AS DOUBLE) END AS demand_value
    FROM raw
)
SELECT * EXCLUDE (price_value, demand_value),
    CASE WHEN isfinite(price_value) THEN price_value END AS price,
    CASE WHEN isfinite(demand_value) THEN demand_value END AS demand,
    coalesce(product IS NOT NULL AND price > 0 AND demand > 0, false) AS is_clean
FROM cast_rows
