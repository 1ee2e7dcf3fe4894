"""Enrich observations with point-in-time promotion status and unit cost."""

from functools import reduce

from pyspark.sql import DataFrame

from pricelever.functions.dates import MAX_TIMESTAMP, cyclical_month_features
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.margins import filter_valid_costs
from pricelever.operators.timelines import join_as_of

_CONTROL_EXPRS = {"promo": "double(on_promo)", **cyclical_month_features("observed_at")}
CONTROLS = tuple(_CONTROL_EXPRS)


def with_context(
    df: DataFrame,
    promotions: DataFrame | None = None,
    unit_costs: DataFrame | None = None,
) -> DataFrame:
    """Return timestamped rows with `on_promo` from `promotions` and `unit_cost` from `unit_costs`, where provided."""
    sources, context_exprs = [], {}
    if promotions is not None:
        promotion_columns = to_aliased_columns(
            since="starts_at", promoted_until=f"coalesce(ends_at, {MAX_TIMESTAMP})"
        )
        sources.append(promotions.select("product", *promotion_columns))
        context_exprs["on_promo"] = "coalesce(promoted_until > observed_at, false)"
    if unit_costs is not None:
        cost_columns = to_aliased_columns(
            since="valid_from", latest_cost="struct(valid_from, cost_id, unit_cost)"
        )
        sources.append(filter_valid_costs(unit_costs).select("product", *cost_columns))
        context_exprs["unit_cost"] = "latest_cost.unit_cost"
    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return join_as_of(df, events).select(
        *df.columns, *to_aliased_columns(**context_exprs)
    )


def with_controls(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return timestamped rows with the numeric promotion and seasonality columns listed in `CONTROLS`."""
    return add_derived_columns(with_context(df, promotions), **_CONTROL_EXPRS)
