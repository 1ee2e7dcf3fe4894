"""Estimate elasticities over time. Partial statistics are computed once per month, then merged for each period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from pricelever.functions.dates import start_of_day_literal, truncate_to_month
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.operators.estimation import (
    ESTIMATE_FIELDS,
    REGRESSION_COLUMNS,
    fit_rows,
    fit_partial_stats,
)
from pricelever.operators.scenarios import (
    OUTCOME_COLUMNS,
    with_default_change,
    with_outcome,
)
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import (
    compute_cumulative_stats,
    colocate_by_product,
    compute_partial_stats,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# A row first appears in the snapshot taken on the first day of the month after it arrived.
FIRST_SNAPSHOT = f"add_months({truncate_to_month('received_at')}, 1)"


def filter_dated(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null `observed_at`."""
    return observations.filter("observed_at IS NOT NULL")


def compute_monthly_stats(
    observations: DataFrame, settings: Settings, keys: Sequence[str] = ("product",)
) -> DataFrame:
    """Compute partial statistics by `keys` and observation `month`, which is null for undated rows."""
    return compute_partial_stats(
        add_derived_columns(observations, month=truncate_to_month("observed_at")),
        [*keys, "month"],
        settings,
    )


def fit_rolling_windows(
    observations: DataFrame, window_months: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each product over the trailing `window_months`, for every month in which it was observed."""
    windows = add_derived_columns(
        colocate_by_product(
            compute_monthly_stats(filter_dated(observations), settings)
        ),
        month_start=f"explode(array({', '.join(f'add_months(month, {offset})' for offset in range(window_months))}))",
    )
    fits = fit_partial_stats(
        windows, settings, ["product", "month_start"], last_month="max(month)"
    )
    return fits.filter("last_month = month_start").select(
        "product", "month_start", *REGRESSION_COLUMNS
    )


def compute_drift(
    observations: DataFrame, split_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's estimate before `split_date` with its estimate from that date onward."""
    periods = add_derived_columns(
        filter_dated(observations).drop("category"),
        later=f"observed_at >= {start_of_day_literal(split_date)}",
    )
    pivot_aggs = {
        f"{column}_{period}": f"max(if({condition}, {column}, NULL))"
        for column in ("elasticity", "reliable", "slope", "stderr")
        for period, condition in (("before", "NOT later"), ("after", "later"))
    }
    drift_threshold = (
        f"{double(settings.critical_value)} * hypot(stderr_before, stderr_after)"
    )
    status_expr = f"""CASE
        WHEN slope_before IS NULL THEN 'new'
        WHEN slope_after IS NULL THEN 'gone'
        WHEN {snap_to_zero("abs(slope_after - slope_before)")} > {drift_threshold} THEN 'shifted'
        ELSE 'stable'
    END"""
    pivoted = (
        fit_rows(periods, settings, ["product", "later"])
        .groupBy("product")
        .agg(*to_aliased_columns(**pivot_aggs))
    )
    return add_derived_columns(pivoted, status=status_expr).drop(
        "slope_before", "slope_after", "stderr_before", "stderr_after"
    )


def compute_arrival_stats(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute partial statistics by product, category (if present) and the `first_snapshot` that includes each row."""
    group_keys = [
        column for column in ("product", "category") if column in observations.columns
    ]
    return compute_partial_stats(
        add_derived_columns(observations, first_snapshot=FIRST_SNAPSHOT),
        [*group_keys, "first_snapshot"],
        settings,
    )


def build_snapshots(
    arrival_stats: DataFrame, dates: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build point-in-time estimates for each of `dates` from the output of `compute_arrival_stats`."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    eligible_stats = colocate_by_product(
        arrival_stats.filter(f"first_snapshot <= DATE '{max(dates).isoformat()}'")
    )
    effective_dates = f"filter(array({date_literals}), day -> day >= first_snapshot AND (next_period IS NULL OR day < next_period))"
    cumulative_stats = compute_cumulative_stats(eligible_stats, "first_snapshot")
    snapshot_stats = add_derived_columns(
        cumulative_stats, snapshot_date=f"explode({effective_dates})"
    ).drop("first_snapshot", "next_period")
    keys = ["snapshot_date", "product"]
    return fit_partial_stats(snapshot_stats, settings, keys).select(
        *keys, *ESTIMATE_FIELDS
    )


def get_estimates_as_of(
    requested_snapshots: DataFrame,
    arrival_stats: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the point-in-time estimate, where one exists, for each distinct `product` and `snapshot_date`.

    `arrival_stats` comes from `compute_arrival_stats`. Any other columns of `requested_snapshots` are
    passed through to avoid joining them back.
    """
    keys = ["product", "snapshot_date"]
    passthrough_aggs = {
        column: f"first({column})"
        for column in requested_snapshots.columns
        if column not in keys
    }
    snapshot_stats = arrival_stats.join(requested_snapshots, "product").filter(
        "first_snapshot <= snapshot_date"
    )
    return fit_partial_stats(snapshot_stats, settings, keys, **passthrough_aggs)


def score_as_of(
    requests: DataFrame, observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each distinct request against the snapshot from the first day of its month.

    Only the requested products and months are fitted.
    """
    keys = ["product", "snapshot_date"]
    keyed_requests = with_default_change(requests, settings).select(
        "request_id",
        "product",
        *to_aliased_columns(snapshot_date=truncate_to_month("requested_at")),
        "price_change_pct",
    )
    request_counts = materialize(
        keyed_requests.groupBy(*keys).agg(*to_aliased_columns(n="count(*)"))
    )
    estimates = get_estimates_as_of(
        request_counts.drop("n"),
        compute_arrival_stats(observations.drop("category"), settings),
        settings,
    )
    estimates = estimates.select(
        *keys, "elasticity", "elastic", "reliable", "avg_price"
    )
    joined = salted_join(
        keyed_requests.distinct(),
        estimates,
        keys,
        "request_id",
        "left",
        sizes=request_counts,
    )
    return with_outcome(joined).select(
        *keyed_requests.columns, "elasticity", "reliable", *OUTCOME_COLUMNS
    )
