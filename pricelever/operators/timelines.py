"""As-of join that attaches the attribute values in effect for each observation's product and timestamp.

A range join would pair every observation of a product with all of its events, and a window per product would
sort the whole panel. Instead, events are bucketed into *periods*. Each period holds its own events and the values
carried forward from earlier periods, and is matched to observations in one salted join. A product with many events
has one period per month with observations. Any other product has a single period, so unless it is a hot key its
rows stay in one partition, and a downstream aggregation by product shuffles only one row for it.
"""

from pyspark.sql import DataFrame

from pricelever.functions.dates import truncate_to_month
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.history import filter_dated
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
    top_n_per_key,
)
from pricelever.operators.skew import find_frequent_keys, salted_join, with_key_hash
from pricelever.workspace import materialize

# Maximum size of a period's event array. Larger periods fall back to sorting observations and events together in slices.
MAX_LISTED_EVENTS = 512
# Each observation scans its period's event array, so products with more events than this are bucketed by month.
MAX_SINGLE_PERIOD_EVENTS = 64

_PERIOD_KEYS = ["product", "month"]
# Sentinel month for a period that covers all time.
_SINGLE_PERIOD_MONTH = "DATE '1970-01-01'"


def _with_period(df: DataFrame, timestamp_col: str, cut: DataFrame | None) -> DataFrame:
    """Add the period key `month`: the calendar month for products in `cut`, and the sentinel for all others."""
    if cut is None:
        return add_derived_columns(df, month=_SINGLE_PERIOD_MONTH)
    joined_df = with_key_hash(df, ["product"]).join(cut, "key_hash", "left")
    return add_derived_columns(
        joined_df,
        month=f"nvl2(key_rows, {truncate_to_month(timestamp_col)}, {_SINGLE_PERIOD_MONTH})",
    ).drop(*cut.columns)


def _build_periods(
    observations_df: DataFrame, events: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Return each period's observation count `n`, `n_events`, `events` array and carried-forward values."""
    combined_df = observations_df.select(*_PERIOD_KEYS).unionByName(
        events, allowMissingColumns=True
    )
    agg_cols = to_aliased_columns(
        n="count_if(since IS NULL)",
        n_events="count(since)",
        **{name: f"max({name})" for name in value_cols},
    )
    preceding_window = "OVER (PARTITION BY product ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carry_forward_cols = to_aliased_columns(
        **{name: f"max({name}) {preceding_window}" for name in value_cols}
    )
    periods_df = (
        combined_df.groupBy(*_PERIOD_KEYS)
        .agg(*agg_cols)
        .select(*_PERIOD_KEYS, "n", "n_events", *carry_forward_cols)
    )
    grouped_events = top_n_per_key(
        events, _PERIOD_KEYS, ["since"], MAX_LISTED_EVENTS
    ).groupBy(*_PERIOD_KEYS)
    event_arrays_df = grouped_events.agg(
        *to_aliased_columns(
            events=f"collect_list(struct(since, {', '.join(value_cols)}))"
        )
    )
    return materialize(
        periods_df.filter("n > 0").join(event_arrays_df, _PERIOD_KEYS, "left")
    )


def _join_as_of_by_sorting(
    observations_df: DataFrame,
    events: DataFrame,
    periods_df: DataFrame,
    value_cols: list[str],
) -> DataFrame:
    """Run a sort-based as-of join for the few periods whose events exceed the array size limit."""
    initial_values_df = periods_df.select(
        *_PERIOD_KEYS,
        *to_aliased_columns(since="CAST(month AS TIMESTAMP_NTZ)"),
        *value_cols,
    )
    period_events_df = add_derived_columns(
        events.join(periods_df, _PERIOD_KEYS, "left_semi").unionByName(
            initial_values_df
        ),
        is_row="false",
    )
    period_observations_df = add_derived_columns(
        observations_df.join(periods_df, _PERIOD_KEYS, "left_semi"),
        since="observed_at",
        is_row="true",
    )
    timeline_df = materialize(
        period_observations_df.unionByName(period_events_df, allowMissingColumns=True)
    )
    running_aggs = {name: RunningAggregate("max", name) for name in value_cols}
    return with_running_aggregates_by_key(
        timeline_df, _PERIOD_KEYS, ["since", "is_row"], **running_aggs
    ).filter("is_row")


def join_as_of(observations_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return dated observations with the maximum of each value column over the product's events up to `observed_at`.

    `events` has `product` and the timestamp `since`; all its other columns are value columns. `observations_df` is
    scanned twice, and once more if any period has more than `MAX_LISTED_EVENTS` events.
    """
    value_cols = events.drop("product", "since").columns
    events = events.filter("since IS NOT NULL")
    frequent_keys_df = find_frequent_keys(
        events, ["product"], min(MAX_SINGLE_PERIOD_EVENTS, MAX_LISTED_EVENTS)
    )
    bucketed_df = _with_period(
        filter_dated(observations_df), "observed_at", frequent_keys_df
    )
    events = _with_period(events, "since", frequent_keys_df)
    periods_df = _build_periods(bucketed_df, events, value_cols)

    effective_events_expr = "filter(events, event -> event.since <= observed_at)"
    as_of_cols = to_aliased_columns(
        **{
            name: f"greatest({name}, array_max({effective_events_expr}.{name}))"
            for name in value_cols
        }
    )
    joined_df = salted_join(
        bucketed_df, periods_df, _PERIOD_KEYS, "observed_at, spark_partition_id()"
    )
    result_df = joined_df.filter(f"n_events <= {MAX_LISTED_EVENTS}").select(
        *observations_df.columns, *as_of_cols
    )
    oversized_periods_df = periods_df.filter(f"n_events > {MAX_LISTED_EVENTS}")
    if oversized_periods_df.count():
        result_df = result_df.union(
            _join_as_of_by_sorting(
                bucketed_df, events, oversized_periods_df, value_cols
            ).select(*result_df.columns)
        )
    return result_df
