"""Top-N, ranking and running aggregate operators that avoid sorting a large group in a single task."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.skew import find_hot_keys, with_key_hash
from pricelever.workspace import materialize

SortOrder = Sequence[str | Column]

_CARRY_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """A running "sum", "min" or "max" of a SQL expression, including or excluding the current row."""

    function: str
    value: str
    inclusive: bool = True


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their `rank`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order, 1).drop("rank")


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as `slice`, for `accumulate_slices`.

    Range boundaries are sampled, so the result is materialized to give every downstream step the same slices.
    """
    # The source partition ID breaks ties, which lets a long run of equal rows span slices.
    partitioned = add_derived_columns(
        df, origin="spark_partition_id()"
    ).repartitionByRange(*order, "origin")
    return materialize(
        add_derived_columns(partitioned.drop("origin"), slice="spark_partition_id()")
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    folds: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: expr(f"{agg.function}({agg.value})").over(
                window.rowsBetween(
                    Window.unboundedPreceding, 0 if agg.inclusive else -1
                )
            )
            for name, agg in folds.items()
        }
    )


def accumulate_slices(
    sliced: DataFrame, keys: Sequence[str], order: SortOrder, **folds: RunningAggregate
) -> DataFrame:
    """Compute running aggregates within each slice in parallel, then merge in the totals of preceding slices."""
    slice_keys = [*keys, "slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *to_aliased_columns(
            **{name: f"{agg.function}({agg.value})" for name, agg in folds.items()}
        )
    )
    carry_aggs = {
        f"{name}_carry": RunningAggregate(agg.function, name, inclusive=False)
        for name, agg in folds.items()
    }
    # Only a slice's first key can continue from an earlier slice, so there is at most one carry row per slice.
    preceding_totals = _apply_window_aggregates(
        slice_totals,
        keys,
        ["slice"],
        carry_aggs | {"begun": RunningAggregate("min", "slice", inclusive=False)},
    )
    carry_df = broadcast(
        preceding_totals.filter("begun IS NOT NULL").drop("begun", *folds)
    )
    merged_columns = {
        name: expr(_CARRY_MERGE_EXPRS[agg.function].format(name, f"{name}_carry"))
        for name, agg in folds.items()
    }
    # Hash partitioning would put several slices in one task.
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_df = _apply_window_aggregates(
        sliced.repartitionById(num_partitions, "slice"), slice_keys, order, folds
    )
    return (
        partial_df.join(carry_df, slice_keys, "left")
        .withColumns(merged_columns)
        .drop(*carry_aggs)
    )


def with_global_running_aggregates(
    df: DataFrame, order: SortOrder, **folds: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the entire DataFrame."""
    return accumulate_slices(assign_range_slices(df, order), [], order, **folds).drop(
        "slice"
    )


def with_running_aggregates_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sizes: DataFrame | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each (non-null) key. Only rows with hot keys are range-partitioned into slices.

    If `df` is expensive to scan, pass `sizes`: a materialized DataFrame with a subset of the key columns and an upper
    bound on each key's row count in `n`. This skips the count and materializes the hot rows before range boundaries
    are sampled from them.
    """
    counts = (
        materialize(df.groupBy(*keys).agg(*to_aliased_columns(n="count(*)")))
        if sizes is None
        else sizes
    )
    count_keys = [key for key in keys if key in counts.columns]
    hot_keys = find_hot_keys(counts, count_keys)
    if hot_keys is None:
        return _apply_window_aggregates(df, keys, order, folds)
    hashed = with_key_hash(df, count_keys)
    non_hot_df, hot_df = (
        hashed.join(hot_keys, "key_hash", how).drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    non_hot_result = _apply_window_aggregates(non_hot_df, keys, order, folds)
    sliced = assign_range_slices(
        hot_df if sizes is None else materialize(hot_df), [*keys, *order]
    )
    return non_hot_result.unionByName(
        accumulate_slices(sliced, keys, order, **folds).drop("slice")
    )


def rank_globally(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based global `rank`, and the total row count.

    No window is needed: each sorted slice numbers its own rows, offset by the sizes of the preceding slices.
    """
    # The low 33 bits of the generated ID hold the row index within its partition.
    local_rank = "monotonically_increasing_id() % shiftleft(1L, 33) + 1"
    sliced = materialize(
        add_derived_columns(
            df.orderBy(*order), slice="spark_partition_id()", rank=local_rank
        )
    )
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = [
        0,
        *itertools.accumulate(
            sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0) + 1)
        ),
    ]
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return (
        sliced.withColumn("rank", expr(f"rank + array({offsets_sql})[slice]")).drop(
            "slice"
        ),
        offsets[-1],
    )
