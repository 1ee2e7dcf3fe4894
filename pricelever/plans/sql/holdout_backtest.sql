WITH observed AS (SELECT product AS unit, * FROM ($clean_rows)),
panel AS (FROM observed WHERE observed_at < DATE '2025-07-01'),
errors AS (
    SELECT product, n AS n_train, count(*) AS n_test, reliable,
        sqrt(avg(pow(y - mean_y - slope * (x - mean_x), 2))) AS of_line, sqrt(avg(pow(y - mean_y, 2))) AS of_mean
    FROM observed JOIN ($rounded_lines) USING (unit)
    WHERE qualifies AND observed_at >= DATE '2025-07-01'
    GROUP BY product, n, reliable
)
SELECT product, n_train, n_test, reliable,
    if(of_line < 1e-9, 0, of_line) AS rmse_model, if(of_mean < 1e-9, 0, of_mean) AS rmse_flat
FROM errors
