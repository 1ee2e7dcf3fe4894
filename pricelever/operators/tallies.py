"""Mergeable sufficient statistics for fitting groups of cleaned rows, in a fixed number of columns.

Partial statistics (tallies) are computed in one pass with map-side aggregation, so a product with a third
of all rows costs no more to shuffle than any other. Statistics of disjoint row sets merge into those of their
union, so months, batches, merchants and title variants can be combined without rescanning the rows.

A partial statistics table has one row per combination of its grouping columns. Throughout, x is ln(price),
y is ln(demand), and sxx, syy and sxy are centred sums of squares and cross products.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.cleaning import MEASURES
from pricelever.operators.skew import materialize_split_by_skew
from pricelever.settings import Settings

# Counting distinct prices would shuffle nearly every row. A few min/max aggregates determine exactly
# whether there are one, two or at least three. Each price has a unique 64-bit hash, since xxhash64
# is one-to-one on eight bytes, and XOR with each mask below reorders the hashes. Given three hashes,
# one diverges from the other two at some bit, and those two diverge at a later bit. A mask that flips
# exactly one of these bits makes the middle hash the min or max. Such a mask exists for any two
# bit positions, so a third price always appears among the extremes.
BIT_MASKS = (
    0x0000000000000000,
    0x00000000FFFFFFFF,
    0x0000FFFF0000FFFF,
    0x00FF00FF00FF00FF,
    0x0F0F0F0F0F0F0F0F,
    0x3333333333333333,
    0x5555555555555555,
)
MAX_TRACKED_PRICES = 3
_CODE_EXTREMES = {
    f"{function}_code_{index}": (function, mask)
    for index, mask in enumerate(BIT_MASKS)
    for function in ("min", "max")
}
_EXTREME_CODES = ", ".join(
    f"{name} ^ {mask}L" for name, (_, mask) in _CODE_EXTREMES.items()
)


def _sub_cent_remainder_expr(value: str) -> str:
    """Build SQL for the sub-cent remainder of `value`. Whole cents, the common case, skip the decimal arithmetic."""
    cents = f"rint({value} * 100)"
    return f"""CASE
        WHEN {cents} / 100 = {value} THEN 0D
        WHEN {cents} = 0 OR {value} >= 1e13 THEN {value} - {cents} / 100
        ELSE double(CAST({value} AS DECIMAL(34, 20)) - CAST(bigint({cents}) AS DECIMAL(16, 0)) * 0.01)
    END"""


def _exact_mean_expr(measure: str) -> str:
    """Build SQL for the mean from a decimal total. Summing doubles could push it to either side of a half cent."""
    cents = f"{measure}_cents"
    remainder = f"{measure}_rest"
    decimal_total = (
        f"CAST({cents} AS DECIMAL(16, 0)) * 0.01 + CAST({remainder} AS DECIMAL(34, 16))"
    )
    total = f"if({cents} > 0 AND {cents} < 9e15, double({decimal_total}), {cents} / 100 + {remainder})"
    return f"coalesce(try_divide({total}, n), 0D)"


# Columns that are merged by the same function that aggregates them.
_SIMPLE_AGGREGATES = {
    "sum_x": ("sum", "x"),
    "sum_y": ("sum", "y"),
    "min_price": ("min", "price"),
    "max_price": ("max", "price"),
    "min_demand": ("min", "demand"),
    "max_demand": ("max", "demand"),
    "price_cents": ("sum", "rint(price * 100)"),
    "price_rest": ("sum", _sub_cent_remainder_expr("price")),
    "demand_cents": ("sum", "rint(demand * 100)"),
    "demand_rest": ("sum", _sub_cent_remainder_expr("demand")),
    **{
        name: (function, f"price_code ^ {mask}L")
        for name, (function, mask) in _CODE_EXTREMES.items()
    },
}
_ROW_AGGREGATES = {
    "n": "count(x)",
    "sxx": "var_pop(x) * count(x)",
    "syy": "var_pop(y) * count(x)",
    "sxy": "covar_pop(x, y) * count(x)",
    **{
        name: f"{function}({value})"
        for name, (function, value) in _SIMPLE_AGGREGATES.items()
    },
}


def _build_merge_aggregates(over: str = "") -> dict[str, str]:
    """Build aggregate expressions that merge partial statistics by group, or over a window if `over` is given."""

    # A centred sum is the within-group sums plus the row-weighted between-group sum. Raw sums of squares
    # suffer catastrophic cancellation for prices that differ by cents, so the between-group term uses
    # `covar_pop`, which centres incrementally.
    def centred_sum_expr(a: str, b: str) -> str:
        mean_a = f"sum_{a} / n"
        overall_mean_b = f"sum(sum_{b}) {over} / sum(n) {over}"
        between_groups = f"covar_pop({mean_a}, sum_{b}) {over} - {overall_mean_b} * covar_pop({mean_a}, n) {over}"
        return f"sum(s{a}{b}) {over} + count(*) {over} * ({between_groups})"

    return {
        "n": f"sum(n) {over}",
        "sxx": f"greatest({centred_sum_expr('x', 'x')}, 0D)",
        "syy": f"greatest({centred_sum_expr('y', 'y')}, 0D)",
        "sxy": centred_sum_expr("x", "y"),
        **{
            name: f"{function}({name}) {over}"
            for name, (function, _) in _SIMPLE_AGGREGATES.items()
        },
    }


# Most frequent category, given one statistics row per category. Ties go to the smallest; null if there is none.
_MODAL_CATEGORY_EXPR = "min(if(category IS NULL, NULL, struct(-n, category))).category"


def _aggregate_rows(df: DataFrame, keys: Sequence[str], **extra: str) -> DataFrame:
    input_exprs = {
        "x": "ln(price)",
        "y": "ln(demand)",
        "price_code": "nvl2(price, xxhash64(price), NULL)",
    }
    return (
        add_derived_columns(df.drop(*input_exprs), **input_exprs)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**_ROW_AGGREGATES, **extra))
    )


def compute_partial_stats(
    df: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Aggregate cleaned rows into partial statistics by `keys`, plus price if `settings.min_prices` exceeds three."""
    return _aggregate_rows(
        df, keys if settings.min_prices <= MAX_TRACKED_PRICES else [*keys, "price"]
    )


def get_grouping_columns(tallies: DataFrame) -> list[str]:
    """Return the grouping columns of a partial statistics table."""
    return [column for column in tallies.columns if column not in _ROW_AGGREGATES]


def merge(tallies: DataFrame, keys: Sequence[str], **extra: str) -> DataFrame:
    """Merge partial statistics into one row per key, computing any `extra` aggregates over the input rows."""
    if not extra and set(get_grouping_columns(tallies)) == set(keys):
        return tallies
    return tallies.groupBy(*keys).agg(
        *to_aliased_columns(**_build_merge_aggregates(), **extra)
    )


def compute_cumulative_stats(tallies: DataFrame, period_col: str) -> DataFrame:
    """Compute cumulative statistics for each series, ordered by `period_col`, and add its `next_period`."""
    grouping_cols = get_grouping_columns(tallies)
    window_spec = f"PARTITION BY {', '.join(column for column in grouping_cols if column != period_col)} ORDER BY {period_col}"
    cumulative_aggs = _build_merge_aggregates(
        f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return tallies.select(
        *grouping_cols,
        *to_aliased_columns(
            **cumulative_aggs, next_period=f"lead({period_col}) OVER ({window_spec})"
        ),
    )


def colocate_by_product(tallies: DataFrame) -> DataFrame:
    """Repartition partial statistics by product, so replicating and merging them needs no further shuffle.

    Per-price statistics can have many rows per product, so they are partitioned by price as well.
    """
    return tallies.repartition(
        "product", *(["price"] if "price" in tallies.columns else [])
    )


def compute_partial_stats_by_product(
    df: DataFrame, keys: Sequence[str], group_sizes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute partial statistics for `colocate_by_product`, repartitioning the input rows first if that shuffles less.

    `group_sizes` must be materialised, with about one row per group: its product's `key_hash` and its row count `n`.
    """
    (stats_are_smaller,) = group_sizes.selectExpr(
        f"{len(_ROW_AGGREGATES)} < {len(MEASURES)} * avg(n)"
    ).first()
    if stats_are_smaller:
        return compute_partial_stats(df, keys, settings)
    product_sizes = group_sizes.groupBy("key_hash").agg(*to_aliased_columns(n="sum(n)"))
    non_hot_df, hot_df = materialize_split_by_skew(
        df.select(*keys, *MEASURES), "product", product_sizes
    )
    partial_stats = compute_partial_stats(non_hot_df, keys, settings)
    return (
        partial_stats
        if hot_df is None
        else partial_stats.union(
            colocate_by_product(compute_partial_stats(hot_df, keys, settings))
        )
    )


def with_exact_price_count(
    group_stats: DataFrame, prices_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set `n_prices` to the exact, uncapped count of distinct prices per key in `prices_df`."""
    price_counts = prices_df.groupBy(*keys).agg(
        *to_aliased_columns(n_prices="count(DISTINCT price)")
    )
    return group_stats.drop("n_prices").join(price_counts, list(keys), "left")


def _finalize_statistics(
    group_stats: DataFrame,
    prices_df: DataFrame,
    keys: Sequence[str],
    settings: Settings,
) -> DataFrame:
    stats = add_derived_columns(
        group_stats,
        n_prices=f"size(array_distinct(array({_EXTREME_CODES})))",
        mean_x="try_divide(sum_x, n)",
        mean_y="try_divide(sum_y, n)",
        mean_price=_exact_mean_expr("price"),
        mean_demand=_exact_mean_expr("demand"),
    ).drop(*_CODE_EXTREMES)
    if settings.min_prices > MAX_TRACKED_PRICES:
        stats = with_exact_price_count(stats, prices_df, keys)
    return add_derived_columns(
        stats,
        qualifies=f"n >= {settings.min_rows} AND n_prices >= {settings.min_prices}",
    )


def compute_statistics(
    df: DataFrame, keys: Sequence[str], settings: Settings, **extra: str
) -> DataFrame:
    """Compute each key's sufficient statistics, means and a `qualifies` flag for having enough rows and prices.

    `extra` aggregates run in the same pass and may use x and y. Only they see rows with null measures.
    `n_prices` is exact up to `settings.min_prices`.
    """
    return _finalize_statistics(_aggregate_rows(df, keys, **extra), df, keys, settings)


def merge_partial_stats(
    tallies: DataFrame, keys: Sequence[str], settings: Settings, **extra: str
) -> DataFrame:
    """Like `compute_statistics`, but from partial statistics. If grouped by category, each key gets its modal one."""
    if "category" in tallies.columns:
        group_stats = merge(
            merge(tallies, [*keys, "category"]),
            keys,
            category=_MODAL_CATEGORY_EXPR,
            **extra,
        )
    else:
        group_stats = merge(tallies, keys, **extra)
    return _finalize_statistics(group_stats, tallies, keys, settings)
