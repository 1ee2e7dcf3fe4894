SELECT received_at::DATE AS received_date, merchant, count(*) AS n_rows, count(*) FILTER (is_clean) AS n_clean,
    count(*) FILTER (observed_at IS NULL) AS n_undated,
    count(*) FILTER (received_at - observed_at > INTERVAL 24 HOURS) AS n_late
FROM ($parsed_observations)
GROUP BY ALL
