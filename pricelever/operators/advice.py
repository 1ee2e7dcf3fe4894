"""Backtest the elasticity estimates against merchants' actual price changes."""

from pyspark.sql import DataFrame

from pricelever.functions.dates import truncate_to_month
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double, is_finite
from pricelever.operators import feeds, history
from pricelever.operators.cleaning import clean
from pricelever.operators.skew import materialize_split_by_skew, with_key_hash
from pricelever.operators.tallies import colocate_by_product
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize, materialize_partitioned

MIN_GAIN = 1e-9

_DIRECTIONS = ("discount", "increase")
_MOVE_AGGREGATES = {
    "moves": "count(*)",
    "gains": f"count_if(revenue_step > {double(MIN_GAIN)})",
    "price_steps": "sum(price_step)",
    "revenue_steps": "sum(revenue_step)",
}


def _log_change_to_percent(mean_log_change: str) -> str:
    pct_change = f"expm1({mean_log_change}) * 100"
    return f"if({is_finite(pct_change)}, {snap_to_zero(pct_change)}, NULL)"


def _split_clean_rows_by_skew(raw_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Materialize the clean rows of regular products (sorted by offer and arrival) and of hot products separately.

    Hot key detection reads only the titles, so each row is parsed once for both the estimates and the price moves.
    """
    key_counts = (
        with_key_hash(raw_df.filter("product IS NOT NULL"), ["product"])
        .groupBy("key_hash")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    clean_df = clean(raw_df).select(*feeds.OFFER_OBSERVATION_COLUMNS)
    regular_df, hot_df = materialize_split_by_skew(
        clean_df, "product", key_counts, ["merchant", *feeds.BATCH_ARRIVAL_ORDER]
    )
    return regular_df, None if hot_df is None else materialize(hot_df)


def _build_arrival_stats(
    regular_df: DataFrame, hot_df: DataFrame | None, settings: Settings
) -> DataFrame:
    """Materialize the monthly statistics, partitioned by product. Only hot products require a shuffle."""
    monthly_stats = colocate_by_product(
        history.compute_arrival_stats(regular_df, settings)
    )
    if hot_df is not None:
        monthly_stats = monthly_stats.union(
            colocate_by_product(history.compute_arrival_stats(hot_df, settings))
        )
    # Sort in a separate step so that no task buffers these wide rows for both an aggregation and a sort.
    unsorted_stats = materialize_partitioned(monthly_stats)
    return materialize_partitioned(unsorted_stats.sortWithinPartitions("product"))


def _extract_price_moves(
    clean_df: DataFrame, settings: Settings, key_counts: DataFrame | None = None
) -> DataFrame:
    """Extract the price moves within the price grid, each with the `snapshot_date` it is evaluated against."""
    grid_bounds = (settings.lowest_points / 100, settings.highest_points / 100)
    moves = feeds.price_moves(
        feeds.select_offer_observations(clean_df, cleaned=True), key_counts
    )
    return add_derived_columns(
        moves.filter(moves.price_change_pct.between(*grid_bounds)),
        snapshot_date=truncate_to_month("old_received_at"),
        direction="if(new_price < old_price, 'discount', 'increase')",
        price_step="ln(new_price / old_price)",
        revenue_step="price_step + ln(new_demand) - ln(old_demand)",
    )


def _aggregate_moves(moves: DataFrame) -> DataFrame:
    """Aggregate moves by product and snapshot, pivoting on direction so that both directions share one fit."""
    aggregates = {
        f"{direction}_{name}": f"{agg_expr} FILTER (WHERE direction = '{direction}')"
        for direction in _DIRECTIONS
        for name, agg_expr in _MOVE_AGGREGATES.items()
    }
    return moves.groupBy("product", "snapshot_date").agg(
        *to_aliased_columns(**aggregates)
    )


def _build_move_totals(
    regular_df: DataFrame, hot_df: DataFrame | None, settings: Settings
) -> DataFrame:
    """Materialize all move totals, partitioned by product. Only the offers of hot products may need skew handling."""
    empty_key_counts = regular_df.select("product", *to_aliased_columns(n="0L")).limit(
        0
    )
    totals = _aggregate_moves(
        _extract_price_moves(regular_df, settings, empty_key_counts)
    )
    if hot_df is not None:
        totals = totals.union(
            _aggregate_moves(_extract_price_moves(hot_df, settings)).repartition(
                "product"
            )
        )
    return materialize_partitioned(totals.sortWithinPartitions("product"))


def _unpivot_directions(totals: DataFrame) -> DataFrame:
    """Unpivot the totals to one row per `direction`, dropping directions with no moves."""
    row_exprs = [
        ", ".join(
            [f"'{direction}'", *(f"{direction}_{name}" for name in _MOVE_AGGREGATES)]
        )
        for direction in _DIRECTIONS
    ]
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (direction, {', '.join(_MOVE_AGGREGATES)})"
    return totals.selectExpr("*", stack_expr).filter("moves > 0")


def _filter_to_snapshot_dates(
    totals: DataFrame, arrival_stats: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Drop totals for dates without a snapshot, i.e. those following a month with no arrivals.

    Invalid rows also count as arrivals, but only matter when there is a gap between the months with clean rows.
    """
    months = arrival_stats.select("first_snapshot").dropna().distinct()
    (has_gap,) = months.selectExpr(
        "count(*) <= months_between(max(first_snapshot), min(first_snapshot))"
    ).first()
    if not has_gap:
        return totals
    snapshot_dates = raw_df.select(
        *to_aliased_columns(snapshot_date=history.FIRST_SNAPSHOT)
    ).distinct()
    return totals.filter(
        totals.snapshot_date.isin([day for (day,) in snapshot_dates.collect()])
    )


def backtest(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the predicted and actual revenue changes of past price moves, by month, flags and direction.

    To avoid data leakage, each move within the price grid is evaluated against the monthly snapshot taken before
    its earlier observation arrived. Moves without such an estimate are excluded. Both changes are geometric
    means. Moves are aggregated by product and month before they are joined to their estimates.
    """
    regular_df, hot_df = _split_clean_rows_by_skew(raw_df)
    arrival_stats = _build_arrival_stats(regular_df, hot_df, settings)
    totals = _filter_to_snapshot_dates(
        _build_move_totals(regular_df, hot_df, settings), arrival_stats, raw_df
    )
    return (
        _unpivot_directions(
            history.get_estimates_as_of(totals, arrival_stats, settings)
        )
        .groupBy("snapshot_date", "reliable", "elastic", "direction")
        .agg(
            *to_aliased_columns(
                n_moves="sum(moves)",
                n_gained="sum(gains)",
                predicted_revenue_pct=_log_change_to_percent(
                    "sum((1 + elasticity) * price_steps) / sum(moves)"
                ),
                actual_revenue_pct=_log_change_to_percent(
                    "sum(revenue_steps) / sum(moves)"
                ),
            )
        )
    )
