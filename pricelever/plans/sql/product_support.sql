SELECT product, n, n_prices, min_price, max_price, mean_price AS avg_price, mean_demand AS avg_demand,
    category, qualifies
FROM ($product_lines)
