"""Jointly optimise prices within a family of substitutes to maximise its total margin.

A product's demand responds to its own price through its elasticity, and to each other member's price through
the family's `spillover` h. For price ratios r, the family's margin is

    exp(h S) * U,  where  S = sum of ln r  and  U = sum of (standalone product margin at r) / r^h.

Only these two totals matter, so there is no need to enumerate pairs or combinations of products. Each product
maximises its term of U plus a Lagrange multiplier (`premium`) times ln r. As the multiplier increases, products move
to higher prices one at a time. A sweep over these steps in multiplier order evaluates each resulting plan with
running totals and selects the best.

That plan is optimal for a family that cannot make a profit. For other families, the sweep also bounds the optimality
gap, which identifies the few members whose optimal price may differ. These are refined by exact search. The bound
shrinks with the square of the family size, so very large families need no refinement. The result is within
`TOLERANCE` of the optimal margin for any family size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.functions.formulas import (
    add_derived_columns,
    to_aliased_columns,
    evaluate_once,
)
from pricelever.functions.numbers import clamp, double
from pricelever.functions.response import (
    optimal_change_points,
    margin,
    price_ratio_from_points,
    price_grid,
)
from pricelever.operators.margins import with_current_cost
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
)
from pricelever.operators.skew import salted_join
from pricelever.operators.substitutes import fit_family_cross_elasticities
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

TOLERANCE = 1e-7
# Cap margins so plan totals stay finite and comparable.
MAX_MARGIN = 1e250


def _utility_term_expr(points: str) -> str:
    """Build the SQL expression for a product's term of U."""
    return f"({margin(price_ratio_from_points(points))} / pow({price_ratio_from_points(points)}, spillover))"


def _with_option_frontiers(offers: DataFrame, settings: Settings) -> DataFrame:
    """Add each product's price `options` and their efficient frontier, `ladder`.

    Each frontier option is optimal for multipliers from its `premium` up to its `left_at`.
    """
    utility_expr = clamp(
        f"nanvl({_utility_term_expr('points')}, 0D)",
        double(-MAX_MARGIN),
        double(MAX_MARGIN),
    )
    option_expr = f"named_struct('points', points, 'share', {utility_expr}, 'level', ln({price_ratio_from_points('points')}))"
    breakpoints_template = "transform(filter(options, b -> b.points {} a.points), b -> (b.share - a.share) / (a.level - b.level))"
    frontier_point_expr = f"""named_struct(
        'premium', coalesce(array_max({breakpoints_template.format("<")}), double('-inf')),
        'left_at', coalesce(array_min({breakpoints_template.format(">")}), double('inf')),
        'points', a.points, 'share', a.share, 'level', a.level)"""
    with_options = add_derived_columns(
        offers,
        options=evaluate_once(
            f"transform({price_grid(settings)}, points -> {option_expr})"
        ),
    )
    return add_derived_columns(
        with_options,
        ladder=f"filter(transform(options, a -> {frontier_point_expr}), a -> a.premium < a.left_at)",
    )


def _find_best_plans(frontiers: DataFrame) -> DataFrame:
    """Return each group's size `n` and the `last_step` of its best plan.

    A product's first step selects the first option on its frontier.
    """
    frontier_points = frontiers.selectExpr(
        "group",
        "product",
        "spillover",
        "ladder",
        "posexplode(ladder) AS (height, rung)",
    )
    delta_exprs = {
        name: f"rung.{name} - coalesce(get(ladder, height - 1).{name}, 0D)"
        for name in ("share", "level")
    }
    steps = frontier_points.select(
        "group",
        "product",
        "spillover",
        "height",
        "rung.premium",
        *to_aliased_columns(**delta_exprs),
    )
    running_aggs = {
        "members": RunningAggregate("sum", "int(height = 0)"),
        "u": RunningAggregate("sum", "share"),
        "s": RunningAggregate("sum", "level"),
    }
    plans = with_running_aggregates_by_key(
        steps, ["group"], ["premium", "product", "height"], **running_aggs
    )
    best_step_expr = "max(struct(members, exp(spillover * s) * u, struct(premium, product, height) AS step)).step"
    return plans.groupBy("group").agg(
        *to_aliased_columns(n="max(members)", last_step=best_step_expr)
    )


def _search_best_combination(
    total: float, spillover: float, members: list[dict]
) -> Iterator[dict]:
    """Yield the optimal combination of the members' `moves`, pruning combinations that are Pareto-dominated in U and S."""
    utilities = np.array([total])
    log_ratio_sums = np.zeros(1)
    backpointers = []
    for member in members:
        utilities = np.add.outer(
            utilities, [move["share"] for move in member["moves"]]
        ).ravel()
        log_ratio_sums = np.add.outer(
            log_ratio_sums, [move["level"] for move in member["moves"]]
        ).ravel()
        order = np.lexsort((-utilities, -log_ratio_sums.round(10)))
        backpointers.append(
            order[np.diff(np.maximum.accumulate(utilities[order]), prepend=-np.inf) > 0]
        )
        utilities = utilities[backpointers[-1]]
        log_ratio_sums = log_ratio_sums[backpointers[-1]]
    plan_index = np.argmax(np.exp(spillover * log_ratio_sums) * utilities)
    for member, pareto_indices in zip(
        reversed(members), reversed(backpointers), strict=True
    ):
        plan_index, move_index = divmod(
            pareto_indices[plan_index], len(member["moves"])
        )
        yield {
            "product": member["product"],
            "revised_points": member["moves"][move_index]["points"],
        }


def _search_family_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                choice
                for family in batch.to_pylist()
                for choice in _search_best_combination(**family)
            ]
        )


def _refine_plans(initial_plans: DataFrame) -> DataFrame:
    """Return `revised_points` for members whose optimal price may differ from the sweep's selection, `rung`.

    At the family's multiplier, every move away from the selected option has a reduced cost.
    The moves in any better plan cost at most `slack` in total.
    """
    multiplier_bounds = to_aliased_columns(
        low="max(rung.premium)", high="min(rung.left_at)"
    )
    groups = initial_plans.groupBy("group").agg(
        *to_aliased_columns(n="count(*)", h="max(spillover)", total="sum(rung.share)"),
        *multiplier_bounds,
    )
    with_slack = add_derived_columns(
        groups.filter("h > 0 AND total > 0"),
        premium=clamp("h * total", "low", "high"),
        mismatch="try_divide(premium, h * total)",
        slack="total * (1 - mismatch + mismatch * ln(mismatch))",
    )
    improvable_groups = materialize(
        with_slack.filter(f"slack > {double(TOLERANCE)} * total")
    )
    move_expr = "named_struct('points', a.points, 'share', a.share - rung.share, 'level', a.level - rung.level)"
    candidate_moves_expr = f"filter(transform(options, a -> {move_expr}), move -> move.share + premium * move.level >= -slack)"
    candidates = add_derived_columns(
        salted_join(initial_plans, improvable_groups, ["group"], "product"),
        moves=candidate_moves_expr,
    ).filter("size(moves) > 1")
    member_aggs = to_aliased_columns(
        members="sort_array(collect_list(struct(product, moves)))"
    )
    families = (
        candidates.groupBy("group", "total", "spillover")
        .agg(*member_aggs)
        .drop("group")
    )
    return families.mapInArrow(
        _search_family_batches, "product STRING, revised_points BIGINT"
    )


def optimize_group_prices(
    offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the jointly optimal `change_points` and `new_margin` to estimates with a unit cost, `group` and `spillover`.

    `standalone_points` is each product's optimal change when priced independently, and `standalone_margin`
    is its margin if every product in its group is priced that way.
    """
    frontiers = materialize(_with_option_frontiers(offers, settings))
    applied_steps_expr = "filter(ladder, (rung, height) -> struct(rung.premium, product, height AS height) <= last_step)"
    with_last_step = salted_join(
        frontiers, materialize(_find_best_plans(frontiers)), ["group"], "product"
    )
    initial_plans = materialize(
        with_last_step.select(
            *offers.columns,
            "options",
            *to_aliased_columns(rung=f"element_at({applied_steps_expr}, -1)"),
        )
    )
    change_columns = to_aliased_columns(
        standalone_points=optimal_change_points(
            margin(price_ratio_from_points("points")), settings
        ),
        change_points="if(spillover = 0, standalone_points, coalesce(int(revised_points), rung.points))",
    )
    final_plans = materialize(
        initial_plans.join(_refine_plans(initial_plans), "product", "left").select(
            *offers.columns, *change_columns
        )
    )
    margin_to_points = {
        "new_margin": "change_points",
        "standalone_margin": "standalone_points",
    }
    lift_aggs = {
        f"{points}_lift": f"exp(sum(spillover * ln({price_ratio_from_points(points)})))"
        for points in margin_to_points.values()
    }
    families = materialize(
        final_plans.groupBy("group").agg(*to_aliased_columns(n="count(*)", **lift_aggs))
    )
    margin_exprs = {
        name: f"{_utility_term_expr(points)} * {points}_lift"
        for name, points in margin_to_points.items()
    }
    return salted_join(final_plans, families, ["group"], "product").select(
        *final_plans.columns, *to_aliased_columns(**margin_exprs)
    )


def optimize_family_prices(
    products: DataFrame, unit_costs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the jointly optimal price change for every reliable product with a cost, holding all other prices fixed.

    `products` comes from `substitutes.build_monthly_series`. A family's `cross_elasticity` is clamped between 0 and its
    smallest absolute own-price elasticity, so raising all its prices together never increases a member's demand.
    """
    with_costs = materialize(with_current_cost(products.drop("series"), unit_costs))
    elasticity_caps = with_costs.groupBy("family_id").agg(
        *to_aliased_columns(n="count(*)", ceiling="-max(elasticity)")
    )
    families = elasticity_caps.join(
        fit_family_cross_elasticities(products), "family_id", "left"
    ).select(
        "family_id",
        "n",
        *to_aliased_columns(
            response=clamp("coalesce(cross_elasticity, 0D)", "0D", "ceiling")
        ),
        *to_aliased_columns(spillover="coalesce(response / (members - 1), 0D)"),
    )
    offers = add_derived_columns(
        salted_join(with_costs, materialize(families), ["family_id"], "product", "left")
        .drop("n", "lane", "lanes")
        .fillna({"response": 0.0, "spillover": 0.0}),
        group="coalesce(concat('family ', family_id), concat('product ', product))",
    )
    return optimize_group_prices(offers, settings).select(
        *("product", "family_id", "elasticity"),
        *to_aliased_columns(cross_elasticity="response"),
        *("unit_cost", "change_points"),
        *to_aliased_columns(
            new_price=f"avg_price * {price_ratio_from_points('change_points')}",
            base_margin=margin("1D"),
        ),
        *("new_margin", "standalone_points", "standalone_margin"),
    )
