"""Margin-maximizing prices and break-even discounts based on unit costs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, is_finite_positive
from pricelever.functions.response import (
    optimal_change_points,
    margin,
    price_ratio_from_points,
)
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.ordering import first_per_key
from pricelever.settings import DEFAULTS, Settings

BISECTION_STEPS = 50


def filter_valid_costs(unit_costs: DataFrame) -> DataFrame:
    """Keep the cost records with a finite, positive `unit_cost`."""
    return unit_costs.filter(is_finite_positive("unit_cost"))


def with_current_cost(estimates: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Join reliable estimates to their latest valid `unit_cost`, dropping products that have none."""
    latest_costs = first_per_key(
        filter_valid_costs(unit_costs),
        ["product"],
        [desc("valid_from"), desc("cost_id")],
    )
    return filter_reliable(estimates).join(
        latest_costs.select("product", "unit_cost"), "product"
    )


def find_optimal_prices(
    estimates: DataFrame, unit_costs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the price change on the grid that maximizes each product's margin, ignoring substitution effects."""
    optimal_points = optimal_change_points(
        margin(price_ratio_from_points("points")), settings
    )
    price_ratio = price_ratio_from_points("change_points")
    return add_derived_columns(
        with_current_cost(estimates, unit_costs), change_points=optimal_points
    ).select(
        "product",
        "unit_cost",
        "change_points",
        *to_aliased_columns(
            new_price=snap_to_zero(f"avg_price * {price_ratio}"),
            base_margin=snap_to_zero(margin("1D")),
            best_margin=snap_to_zero(margin(price_ratio)),
        ),
    )


def compute_break_even_discounts(
    estimates: DataFrame, unit_costs: DataFrame
) -> DataFrame:
    """Compute the largest discount, as a fraction, that preserves each profitable product's current margin.

    Discounts that at least break even form an interval from zero, whose upper bound is found by per-row bisection.
    """
    profitable = with_current_cost(estimates, unit_costs).filter(
        "unit_cost < avg_price"
    )
    candidate = "(depth + headroom / pow(2, step))"
    preserves_margin = (
        f"log1p(-{candidate} / headroom) + elasticity * log1p(-{candidate}) >= 0"
    )
    max_discount = f"aggregate(sequence(1, {BISECTION_STEPS}), 0D, (depth, step) -> if({preserves_margin}, {candidate}, depth))"
    return add_derived_columns(
        profitable, headroom="(avg_price - unit_cost) / avg_price"
    ).select(
        "product",
        "elasticity",
        "avg_price",
        "unit_cost",
        *to_aliased_columns(
            break_even_discount=f"if(elasticity * (avg_price - unit_cost) / avg_price >= -1, 0D, {max_discount})"
        ),
    )
