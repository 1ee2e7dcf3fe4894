"""Measure the lift from past promotions."""

from pyspark.sql import DataFrame

from pricelever.functions.dates import MAX_TIMESTAMP, truncate_to_month
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, is_finite
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
)
from pricelever.operators.skew import salted_join
from pricelever.operators.timelines import join_as_of
from pricelever.workspace import materialize

_MEASURES = ("price", "demand")


def _build_measure_exprs(suffix: str, template: str) -> dict[str, str]:
    return {f"{measure}_{suffix}": template.format(measure) for measure in _MEASURES}


def merge_promotion_episodes(promotions: DataFrame) -> DataFrame:
    """Merge each product's overlapping or adjacent promotions into episodes from `starts_at` to `until`."""
    intervals = add_derived_columns(
        promotions, until=f"coalesce(ends_at, {MAX_TIMESTAMP})"
    ).filter("until > starts_at")
    longest_intervals = materialize(
        intervals.groupBy("product", "starts_at").agg(
            *to_aliased_columns(until="max(until)")
        )
    )
    with_prior_end = materialize(
        with_running_aggregates_by_key(
            longest_intervals,
            ["product"],
            ["starts_at"],
            covered=RunningAggregate("max", "until", inclusive=False),
        )
    )
    episode_start = RunningAggregate("max", "if(starts_at <= covered, NULL, starts_at)")
    with_episode_start = with_running_aggregates_by_key(
        with_prior_end, ["product"], ["starts_at"], opened_at=episode_start
    )
    return with_episode_start.groupBy(
        "product", *to_aliased_columns(starts_at="opened_at")
    ).agg(*to_aliased_columns(until="max(until)"))


def compute_promotion_lift(
    df: DataFrame, promotions: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compute the percentage lift in price, demand and revenue for each promotion episode of a fitted product.

    The baseline is the product's log-scale mean over its unpromoted rows, plus the month effect estimated from the
    unpromoted rows in its category. A product that was always promoted has no baseline and gets nulls.
    """
    events = merge_promotion_episodes(promotions).select(
        "product",
        *to_aliased_columns(since="starts_at", latest="struct(starts_at, until)"),
    )
    group_columns = to_aliased_columns(
        episode="if(latest.until > observed_at, latest, NULL)",
        month=truncate_to_month("observed_at"),
    )
    monthly_stats = materialize(
        join_as_of(df.select("product", "observed_at", *_MEASURES), events)
        .groupBy("product", *group_columns)
        .agg(
            *to_aliased_columns(
                n_rows="count(*)", **_build_measure_exprs("sum", "sum(ln({0}))")
            )
        )
    )
    unpromoted_mean = "sum({0}_sum) FILTER (WHERE episode IS NULL) / sum(n_rows) FILTER (WHERE episode IS NULL)"
    baseline_aggs = to_aliased_columns(
        n="count(*)", **_build_measure_exprs("usual", unpromoted_mean)
    )
    residual_columns = ["product", "category", "episode", "month", "n_rows"]
    residual_columns += to_aliased_columns(
        **_build_measure_exprs("sum", "{0}_sum - n_rows * {0}_usual")
    )

    baselines = (
        monthly_stats.groupBy("product")
        .agg(*baseline_aggs)
        .join(estimates.select("product", "category"), "product")
    )
    residuals = materialize(
        salted_join(
            monthly_stats, materialize(baselines), ["product"], "episode, month"
        ).select(*residual_columns)
    )
    month_effects = (
        residuals.groupBy("category", "month").agg(*baseline_aggs).fillna(0.0)
    )
    with_month_effects = salted_join(
        residuals, materialize(month_effects), ["category", "month"], "product, episode"
    )

    log_lift_aggs = to_aliased_columns(
        n="sum(n_rows)", **_build_measure_exprs("shift", "sum({0}_sum) / sum(n_rows)")
    )
    lifts = add_derived_columns(
        with_month_effects.select(*residual_columns)
        .filter("episode IS NOT NULL")
        .groupBy("product", "episode")
        .agg(*log_lift_aggs),
        **_build_measure_exprs("lift", "expm1({0}_shift) * 100"),
        revenue_lift="expm1(price_shift + demand_shift) * 100",
    )
    output_exprs = {
        f"{name}_lift_pct": f"if({is_finite(f'{name}_lift')}, {snap_to_zero(f'{name}_lift')}, NULL)"
        for name in (*_MEASURES, "revenue")
    }
    episode_bounds = to_aliased_columns(
        starts_at="episode.starts_at", ends_at=f"nullif(episode.until, {MAX_TIMESTAMP})"
    )
    return lifts.select(
        "product", *episode_bounds, "n", *to_aliased_columns(**output_exprs)
    )
