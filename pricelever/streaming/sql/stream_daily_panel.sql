SELECT product, seen_at::DATE AS seen_date, price, count(DISTINCT impression_id) AS demand
FROM impressions
WHERE product IS NOT NULL AND seen_at IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
