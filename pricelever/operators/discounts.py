"""Revenue-based discount rankings, price recommendations and budget allocation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from pricelever.functions import response
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import double
from pricelever.functions.response import BASE_REVENUE
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.ordering import (
    RunningAggregate,
    SortOrder,
    accumulate_slices,
    assign_range_slices,
    first_per_key,
    rank_globally,
    top_n_per_key,
)
from pricelever.operators.scenarios import (
    OUTCOME_COLUMNS,
    score_default_change,
    score_grid,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize


def rank_by_discount_gain(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all reliable products by relative revenue gain under the default discount."""
    columns = [
        "product",
        "category",
        "elasticity",
        "avg_price",
        "classification",
        *OUTCOME_COLUMNS,
    ]
    scored = score_default_change(estimates, settings).select(*columns)
    ranking, _ = rank_globally(scored, [desc("revenue_change_pct"), "product"])
    return ranking.select("rank", *columns)


def rank_top_by_category(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top products in each category by absolute revenue gain under the default discount."""
    gains = add_derived_columns(
        filter_reliable(estimates).filter("elasticity < -1"),
        base_revenue=BASE_REVENUE,
        revenue_gain=response.revenue_gain(double(1 + settings.default_change)),
    )
    top_products = top_n_per_key(
        gains, ["category"], [desc("revenue_gain"), "product"], settings.ranked_products
    )
    return top_products.select(
        "category", "rank", "product", "elasticity", "base_revenue", "revenue_gain"
    )


def compare_discount_strategies(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare revenue with no discount, a blanket discount and an elastic-only discount, per category and in total."""
    discounted_revenue = response.revenue(double(1 + settings.default_change))
    scopes_expr = (
        "explode(map('category', category, 'total', NULL)) AS (scope, category)"
    )
    products = filter_reliable(estimates).select(
        "elastic",
        *to_aliased_columns(base=BASE_REVENUE, discounted=discounted_revenue),
        expr(scopes_expr),
    )
    # The placeholder ensures the report has a total row even when the catalogue is empty.
    placeholder = estimates.sparkSession.range(1, numPartitions=1).select(
        *to_aliased_columns(scope="'total'")
    )
    return (
        products.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("scope", "category")
        .agg(
            *to_aliased_columns(
                n_products="count(base)",
                n_targeted="count_if(elastic)",
                base_revenue="coalesce(sum(base), 0D)",
                blanket_revenue="coalesce(sum(discounted), 0D)",
                targeted_revenue="coalesce(sum(if(elastic, discounted, base)), 0D)",
            )
        )
    )


def recommend_price_changes(
    fits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reliable product's revenue-maximising price change within its `min_price` and `max_price`."""
    candidates = score_grid(fits, settings).withColumn(
        "allowed",
        expr(
            "change_points = 0 OR (new_price >= min_price AND new_price <= max_price)"
        ),
    )
    order = [
        desc("allowed"),
        desc("revenue_change_pct"),
        F.abs("change_points"),
        "change_points",
    ]
    advice_expr = "CASE WHEN change_points < 0 THEN 'discount' WHEN change_points = 0 THEN 'hold' ELSE 'raise' END"
    return first_per_key(candidates, ["product"], order).select(
        "product",
        "elasticity",
        *to_aliased_columns(advice=advice_expr),
        "change_points",
        *OUTCOME_COLUMNS,
    )


def _discount_cost_expr(points: str) -> str:
    """Build the SQL expression for a discount's cost: the price reduction times units sold at the lower price."""
    return (
        f"({BASE_REVENUE} * ({points} / 100D) * pow(1 - {points} / 100D, elasticity))"
    )


def _revenue_gain_expr(points: str) -> str:
    return response.revenue_gain(f"(1 - {points} / 100D)")


def _select_steps_within_budget(
    steps: DataFrame, order: SortOrder, budget: float
) -> list[DataFrame]:
    """Greedily select range-sliced steps in order, skipping any that exceed the remaining budget.

    A product's deeper steps cost more, so skipping one step also skips all that depend on it.
    """
    selected_dfs, remaining_budget = [], budget
    while True:
        affordable_steps = steps.filter(f"added_spend <= {double(remaining_budget)}")
        cumulative = materialize(
            accumulate_slices(
                affordable_steps,
                [],
                order,
                spent=RunningAggregate("sum", "added_spend"),
            )
        )
        within_budget = f"spent <= {double(remaining_budget)}"
        spent = cumulative.filter(within_budget).selectExpr("max(spent)").first()[0]
        if spent is None:
            return selected_dfs
        selected_dfs.append(cumulative.filter(within_budget).drop("spent"))
        steps = cumulative.filter(f"NOT {within_budget}").drop("spent")
        remaining_budget = remaining_budget - spent


def allocate_budget(
    estimates: DataFrame, budget_fraction: float, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate `budget_fraction` of the reliable products' revenue to the discounts that add the most revenue.

    Each additional step of a product's discount has a lower marginal return than the previous one.
    Greedily selecting steps across all products by descending return, while cumulative spend stays
    within budget, therefore solves this knapsack problem to within one step.
    """
    step_size = settings.step_points
    discount_grid = f"explode(sequence(0, if(elasticity < -1, {-settings.lowest_points}, 0), {step_size}))"
    previous_points = f"greatest(discount_points - {step_size}, 0)"
    steps = add_derived_columns(
        filter_reliable(estimates), discount_points=discount_grid
    ).select(
        "product",
        "discount_points",
        *to_aliased_columns(
            base_revenue=BASE_REVENUE,
            spend=_discount_cost_expr("discount_points"),
            gain=_revenue_gain_expr("discount_points"),
            added_spend=f"spend - {_discount_cost_expr(previous_points)}",
            payback=f"coalesce(try_divide(gain - {_revenue_gain_expr(previous_points)}, added_spend), 0D)",
        ),
    )
    order = [desc("payback"), "product", "discount_points"]
    sliced_steps = assign_range_slices(
        steps.filter("discount_points = 0 OR base_revenue > 0"), order
    )
    undiscounted = sliced_steps.filter("discount_points = 0")
    # Leave room for floating-point error so the total stays within budget regardless of summation order.
    budget = (
        budget_fraction
        * undiscounted.selectExpr("coalesce(sum(base_revenue), 0D)").first()[0]
        * (1 - 1e-12)
    )
    selected_dfs = _select_steps_within_budget(
        sliced_steps.filter("discount_points > 0"), order, budget
    )
    allocated_steps = reduce(DataFrame.unionByName, selected_dfs, undiscounted)
    max_aggs = {
        name: f"max({name})"
        for name in ("base_revenue", "discount_points", "spend", "gain")
    }
    return allocated_steps.groupBy("product").agg(*to_aliased_columns(**max_aggs))
