"""Elasticity estimators that are less prone to confounding than the naive OLS slope.

Sellers raise prices when interest is high and cut them during promotions, which makes price endogenous.
These estimators either control for the confounders or use an instrument to isolate exogenous price variation.
"""

from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.operators.context import CONTROLS, with_context, with_controls
from pricelever.operators.estimation import with_ols_fit
from pricelever.operators.regression import (
    cross_product_name,
    partial_out,
    cross_product_aggregates,
)
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings

# A control with residual variance below this is treated as collinear with the preceding controls.
REDUNDANT_VARIANCE_THRESHOLD = 1e-11
# The slope is null when the controls leave less than this share of the price variance unexplained.
MIN_UNEXPLAINED_SHARE = 1e-3
MIN_FIRST_STAGE_R2 = 1e-6
# The standard rule of thumb for the first-stage F-statistic.
WEAK_INSTRUMENT_F = 10


def fit_controlled_slopes(
    df: DataFrame, promotions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's slope controlling for promotion and seasonality, alongside its naive slope."""
    cross_product_aggs = cross_product_aggregates([*CONTROLS, "x", "y"])
    product_stats = compute_statistics(
        with_controls(df, promotions), ["product"], settings, **cross_product_aggs
    ).filter("qualifies")
    residual_stats = partial_out(
        with_ols_fit(product_stats),
        CONTROLS,
        ["x", "y"],
        floor=f"n * {double(REDUNDANT_VARIANCE_THRESHOLD)}",
    )
    slope_expr = f"""CASE
        WHEN {cross_product_name("x", "x")} < {double(MIN_UNEXPLAINED_SHARE)} * sxx THEN NULL
        WHEN flat_demand THEN 0D
        ELSE try_divide({cross_product_name("x", "y")}, {cross_product_name("x", "x")})
    END"""
    return residual_stats.select(
        "product",
        "n",
        *to_aliased_columns(
            naive_elasticity=snap_to_zero("slope"), elasticity=snap_to_zero(slope_expr)
        ),
    )


def fit_instrumented_slopes(
    df: DataFrame, unit_costs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's slope using unit cost as an instrumental variable for price."""
    with_instrument = add_derived_columns(
        with_context(df, unit_costs=unit_costs).filter("unit_cost IS NOT NULL"),
        z="ln(unit_cost)",
    )
    product_stats = compute_statistics(
        with_instrument,
        ["product"],
        settings,
        cost_varies="max(unit_cost) > min(unit_cost)",
        szz="regr_sxx(x, z)",
        szx="regr_sxy(x, z)",
        szy="regr_sxy(y, z)",
    )
    iv_fits = add_derived_columns(
        with_ols_fit(product_stats.filter("qualifies AND cost_varies")),
        relevance="least(coalesce(try_divide(szx * szx, szz * sxx), 0D), 1D)",
        ratio=f"if(relevance < {double(MIN_FIRST_STAGE_R2)}, NULL, if(flat_demand, 0D, szy / szx))",
    )
    return iv_fits.select(
        "product",
        "n",
        *to_aliased_columns(
            naive_elasticity=snap_to_zero("slope"),
            elasticity=snap_to_zero("ratio"),
            first_stage_r2=snap_to_zero("relevance"),
            weak_instrument=f"(n - 2) * relevance < {WEAK_INSTRUMENT_F} * (1 - relevance)",
        ),
    )
