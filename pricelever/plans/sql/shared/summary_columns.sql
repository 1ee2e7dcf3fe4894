count(elasticity) AS total_products,
count(*) FILTER (well_fit) AS well_fit_products,
count(*) FILTER (reliable) AS reliable_products,
coalesce(round_even(1000e0 * count(*) FILTER (elasticity < 0) / nullif(count(elasticity), 0), 0) / 10, 0)
    AS pct_negative_sign,
printf('%.4f', (quantile_disc(elasticity, 0.5) FILTER (reliable)
    - quantile_disc(-elasticity, 0.5) FILTER (reliable)) / 2)::DOUBLE AS median_reliable_elasticity,
coalesce(round_even(1000e0 * count(*) FILTER (reliable AND elastic) / nullif(count(*) FILTER (reliable), 0), 0) / 10, 0)
    AS pct_elastic_among_reliable
