"""Build observation panels from other record types and fit elasticities by alternative grouping keys."""

from pyspark.sql import DataFrame

from pricelever.functions.dates import truncate_to_day
from pricelever.functions.formulas import to_aliased_columns
from pricelever.functions.numbers import is_finite_positive
from pricelever.functions.titles import normalize_title
from pricelever.operators.cleaning import clean
from pricelever.operators.estimation import (
    ESTIMATE_FIELDS,
    REGRESSION_COLUMNS,
    fit_rows,
    fit_partial_stats,
)
from pricelever.operators.tallies import compute_partial_stats
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

DAILY_KEYS = ("product", "seen_date", "price")


def build_daily_panel(impressions: DataFrame) -> DataFrame:
    """Compute demand as the distinct impression count per product, day and price. Supports batch and streaming."""
    valid_df = impressions.filter(
        f"product IS NOT NULL AND seen_at IS NOT NULL AND {is_finite_positive('price')}"
    )
    events = valid_df.select(
        "impression_id",
        "product",
        *to_aliased_columns(seen_date=truncate_to_day("seen_at")),
        "price",
    )
    # Streaming keeps only the IDs in state. Batch deduplicates on whole rows, which avoids a sort.
    deduplicated = (
        events.dropDuplicates(["impression_id"])
        if events.isStreaming
        else events.distinct()
    )
    return deduplicated.groupBy(*DAILY_KEYS).agg(*to_aliased_columns(demand="count(*)"))


def fit_order_lines(
    lines: DataFrame, parts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit elasticities from quantity sold and net unit price. `parts` is joined after the lines are aggregated."""
    sales = lines.select(
        *to_aliased_columns(
            product="l_partkey",
            price="try_divide(l_extendedprice * (1 - l_discount), l_quantity)",
            demand="l_quantity",
        )
    )
    fits = fit_rows(clean(sales), settings).drop("category")
    with_category = fits.join(
        parts.select(*to_aliased_columns(product="p_partkey", category="p_type")),
        "product",
        "left",
    )
    return with_category.select(
        *to_aliased_columns(product="string(product)"), *ESTIMATE_FIELDS
    ).fillna({"category": ""})


def fit_merged_titles(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit elasticities per `product_key`, merging titles that differ only in case, whitespace or Unicode form."""
    title_stats = compute_partial_stats(
        df, ["product", "category"], settings
    ).withColumn("product_key", normalize_title("product"))
    keyed_stats = materialize(title_stats).filter("product_key != ''")
    title_counts = keyed_stats.groupBy("product_key").agg(
        *to_aliased_columns(n_titles="count(DISTINCT product)")
    )
    fits = fit_partial_stats(keyed_stats, settings, ["product_key"])
    return fits.join(title_counts, "product_key").select(
        "product_key", "n_titles", *ESTIMATE_FIELDS
    )


def fit_by_merchant(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a regression per product and merchant, and add the product's overall elasticity across all its rows."""
    keys = ["product", "merchant"]
    merchant_stats = materialize(compute_partial_stats(df, keys, settings))
    overall_fits = fit_partial_stats(merchant_stats, settings).select(
        "product", *to_aliased_columns(overall_elasticity="elasticity")
    )
    merchant_fits = fit_partial_stats(
        merchant_stats.filter("merchant IS NOT NULL"), settings, keys
    )
    return merchant_fits.select(*keys, *REGRESSION_COLUMNS).join(
        overall_fits, "product"
    )
