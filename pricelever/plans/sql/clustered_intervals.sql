WITH scores AS (
    SELECT product, elasticity, slope, n, sxx,
        sum(CASE WHEN flat THEN 0 ELSE (x - mean_x) * (y - mean_y - slope * (x - mean_x)) END) AS score
    FROM ($clean_rows) JOIN ($product_fits) USING (product)
    GROUP BY product, elasticity, slope, n, sxx, date_trunc('month', observed_at)
)
SELECT product, elasticity, count(*) AS n_clusters,
    sqrt(n_clusters / nullif(n_clusters - 1, 0) * (n - 1) / (n - 2) * sum(score * score)) / sxx AS stderr,
    slope - 1.960201239890626e0 * stderr AS ci_low, slope + 1.960201239890626e0 * stderr AS ci_high
FROM scores
GROUP BY product, elasticity, slope, n, sxx
