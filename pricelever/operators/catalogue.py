"""Catalogue-wide summaries, listings and rankings."""

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import double, percentage, round_half_even
from pricelever.operators.estimation import (
    ESTIMATE_FIELDS,
    fit_rows,
    is_reliable,
    filter_reliable,
)
from pricelever.operators.ordering import (
    RunningAggregate,
    rank_globally,
    with_global_running_aggregates,
    top_n_per_key,
)
from pricelever.operators.tallies import with_exact_price_count
from pricelever.settings import DEFAULTS, Settings

SUMMARY_FIELDS = {
    "total_products": "BIGINT",
    "well_fit_products": "BIGINT",
    "reliable_products": "BIGINT",
    "pct_negative_sign": "DOUBLE",
    "median_reliable_elasticity": "DOUBLE",
    "pct_elastic_among_reliable": "DOUBLE",
}

# Sketch sizes: a standard error of 0.8% on distinct counts and a rank error of 0.05% on quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000


def summarize(
    estimates: DataFrame, keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate well-fit and reliable counts and elasticity metrics, overall or per key.

    The median is exact. Spark keeps one counter per distinct value, and reliable elasticities are bounded
    and rounded to four decimal places, so the aggregation state does not grow with the catalogue.
    """
    aggregated = estimates.groupBy(*keys).agg(
        *to_aliased_columns(
            **extra_aggs,
            total_products="count(elasticity)",
            well_fit_products="count_if(well_fit)",
            reliable_products="count_if(reliable)",
            negative="count_if(elasticity < 0)",
            middle="median(if(reliable, elasticity, NULL))",
            reliably_elastic="count_if(reliable AND elastic)",
        )
    )
    summary = add_derived_columns(
        aggregated,
        pct_negative_sign=percentage("negative", "total_products"),
        median_reliable_elasticity=round_half_even("middle", 4),
        pct_elastic_among_reliable=percentage("reliably_elastic", "reliable_products"),
    )
    return summary.select(*keys, *extra_aggs, *SUMMARY_FIELDS)


def summarize_price_tiers(estimates: DataFrame, num_tiers: int = 10) -> DataFrame:
    """Summarize equal-sized tiers of products, numbered by ascending average price."""
    order_by = ["avg_price", "product"]
    ranked, num_products = rank_globally(
        estimates.select(*order_by, "elasticity", "well_fit", "elastic", "reliable"),
        order_by,
    )
    tiered = add_derived_columns(
        ranked, tier=f"int({num_tiers} * (rank - 1) DIV {num_products}) + 1"
    )
    return summarize(
        tiered, ["tier"], min_price="min(avg_price)", max_price="max(avg_price)"
    )


def summarize_thresholds(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    min_rows: Sequence[int] = (6, 12, 24),
    min_prices: Sequence[int] = (3, 5, 8),
    min_r2: Sequence[float] = (0.01, 0.05, 0.2),
    min_slope: Sequence[int] = (-20, -10, -5),
) -> DataFrame:
    """Summarize every threshold combination. Fits do not depend on the thresholds, so they are computed once."""
    relaxed_settings = replace(settings, min_rows=min(min_rows), min_prices=1)
    fits = with_exact_price_count(
        fit_rows(df.drop("category"), relaxed_settings), df, ["product"]
    )

    keys = ["min_rows", "min_prices", "min_r2", "min_slope"]
    combinations = ", ".join(
        f"struct({n}, {prices}, {double(r2)}, {slope})"
        for n, prices, r2, slope in itertools.product(
            min_rows, min_prices, min_r2, min_slope
        )
    )
    grid_expr = f"inline(array({combinations})) AS ({', '.join(keys)})"
    evaluated = add_derived_columns(
        fits.selectExpr(
            "n", "n_prices", "slope", "exact_r2", "elasticity", "elastic", grid_expr
        ),
        well_fit="exact_r2 >= min_r2",
        reliable=is_reliable("min_r2", "min_slope", double(settings.max_slope)),
    ).filter("n >= min_rows AND n_prices >= min_prices")
    # Placeholder rows with null estimates keep combinations in the report even when no product qualifies.
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(grid_expr)
    return summarize(
        evaluated.unionByName(placeholders, allowMissingColumns=True), keys
    )


def build_product_listing(estimates: DataFrame) -> DataFrame:
    """Rank each product in code point order, among all fitted products and among the reliable ones."""
    ranked = with_global_running_aggregates(
        estimates.select("product", "reliable"),
        ["product"],
        rank_all=RunningAggregate("sum", "1"),
        reliable_so_far=RunningAggregate("sum", "int(reliable)"),
    )
    return ranked.select(
        "product",
        "rank_all",
        *to_aliased_columns(rank_reliable="if(reliable, reliable_so_far, NULL)"),
    )


def rank_extreme_elasticities(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 'most_elastic' and 'least_elastic' reliable estimates, each ranked by ascending elasticity."""
    reliable = filter_reliable(estimates)
    order_by = ["elasticity", "product"]
    top_n = settings.ranked_products
    most_elastic = add_derived_columns(
        reliable.orderBy(*order_by).limit(top_n), list_name="'most_elastic'"
    )
    least_elastic = add_derived_columns(
        reliable.orderBy(*map(desc, order_by)).limit(top_n), list_name="'least_elastic'"
    )
    ranked = top_n_per_key(
        most_elastic.union(least_elastic), ["list_name"], order_by, top_n
    )
    return ranked.select("list_name", "rank", "product", *ESTIMATE_FIELDS)


def compute_elasticity_quantiles(
    estimates: DataFrame, percentiles: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute approximate elasticity percentiles for all fitted products and for the reliable ones."""
    scoped = add_derived_columns(
        estimates,
        scope="explode(if(reliable, array('fitted', 'reliable'), array('fitted')))",
    )
    fractions = ", ".join(double(percentile / 100) for percentile in percentiles)
    aggregated = scoped.groupBy("scope").agg(
        *to_aliased_columns(
            n_products="count(*)",
            pct=f"array({', '.join(map(str, percentiles))})",
            elasticity=f"percentile_approx(elasticity, array({fractions}), {QUANTILE_ACCURACY})",
        )
    )
    exploded = aggregated.selectExpr(
        "scope", "n_products", "inline(arrays_zip(pct, elasticity))"
    )
    return exploded.select("scope", "pct", "n_products", "elasticity")


def sketch_categories(df: DataFrame) -> DataFrame:
    """Estimate distinct counts and price percentiles per category from clean rows. Only sketches are shuffled."""
    approx_distinct_template = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{}}), {DISTINCT_SKETCH_BITS}))"
    )
    aggregated = df.groupBy("category").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_products=approx_distinct_template.format("product"),
            n_prices=approx_distinct_template.format("price"),
            prices=f"percentile_approx(price, array(0.1D, 0.5D, 0.9D), {QUANTILE_ACCURACY})",
        )
    )
    return add_derived_columns(
        aggregated, price_p10="prices[0]", price_p50="prices[1]", price_p90="prices[2]"
    ).drop("prices")
