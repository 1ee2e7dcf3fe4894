"""Estimate cross elasticities against a price index of substitutes, and compute their effect on price plans.

Family members are never joined pairwise, so the cost stays linear in family size.
"""

import math

from pyspark.sql import DataFrame

from pricelever.functions import response
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.price_plans import get_latest_lines
from pricelever.operators.skew import salted_join
from pricelever.operators.substitutes import (
    SUBSTITUTE_BOUNDS,
    fit_own_and_cross_elasticities,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# Number of Taylor series terms for exp. On the default grid the argument stays within 7, where 40 terms give full precision.
SERIES_TERMS = 64


def _count_family_members(products: DataFrame) -> DataFrame:
    return (
        products.filter("family_id IS NOT NULL")
        .groupBy("family_id")
        .agg(*to_aliased_columns(n="count(*)"))
    )


def fit_index_elasticities(products: DataFrame) -> DataFrame:
    """Fit each product's elasticities with respect to its own price and its substitutes' price index.

    `products` comes from `substitutes.build_monthly_series`. The monthly index is the average log price
    of the substitutes observed that month, each centred on its own mean log price.
    """
    mean_log_price = (
        "try_divide(aggregate(series.x, 0D, (total, x) -> total + x), size(series))"
    )
    members = add_derived_columns(
        products.filter("family_id IS NOT NULL"), usual=mean_log_price
    )
    price_levels = (
        members.selectExpr("family_id", "usual", "inline(series)")
        .groupBy("family_id", "month")
        .agg(*to_aliased_columns(total="sum(x - usual)", seen="count(*)"))
        .groupBy("family_id")
        .agg(
            *to_aliased_columns(
                levels="map_from_entries(collect_list(struct(month, struct(total, seen))))"
            )
        )
    )
    families = materialize(
        _count_family_members(products).join(price_levels, "family_id")
    )
    product_months = add_derived_columns(
        salted_join(members, families, ["family_id"], "product").selectExpr(
            "*", "inline(series)"
        ),
        n_rivals="n - 1",
        z="try_divide(levels[month].total - (x - usual), levels[month].seen - 1)",
    )
    return fit_own_and_cross_elasticities(
        product_months, ["product", "family_id", "n_rivals"]
    )


def _build_product_responses(products: DataFrame) -> DataFrame:
    """Return reliable products with their `base` revenue and, where it indicates substitution, `cross_elasticity`."""
    lower_bound, upper_bound = map(double, SUBSTITUTE_BOUNDS)
    plausible_fits = fit_index_elasticities(products).filter(
        f"cross_elasticity BETWEEN {lower_bound} AND {upper_bound}"
    )
    reliable = add_derived_columns(
        filter_reliable(products).drop("series"), base=response.BASE_REVENUE
    )
    return materialize(
        reliable.join(
            plausible_fits.select("product", "cross_elasticity"), "product", "left"
        )
    )


def compute_plan_effects(
    plan_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each plan's revenue gain on repriced products and its cross-price effect on substitutes.

    A plan moves the substitute price index of all unchanged family members by the same `shift`. Their combined gain,
    the sum of base * (exp(cross elasticity * shift) - 1), is a power series whose coefficients depend only on the
    family. Each plan therefore needs one evaluation per affected family rather than one per member.
    """
    members = _build_product_responses(products)
    cross_elastic_members = members.filter("cross_elasticity IS NOT NULL")
    terms = add_derived_columns(
        cross_elastic_members, degree=f"explode(sequence(1, {SERIES_TERMS}))"
    ).groupBy("family_id", "degree")
    factorials = ", ".join(
        double(math.factorial(degree)) for degree in range(SERIES_TERMS + 1)
    )
    coefficients = (
        terms.agg(
            *to_aliased_columns(
                n_responding="count(*)",
                moment="sum(base * pow(cross_elasticity, degree))",
            )
        )
        .groupBy("family_id", "n_responding")
        .agg(
            *to_aliased_columns(
                terms=f"sort_array(collect_list(struct(-degree, moment / array({factorials})[degree] AS c))).c"
            )
        )
    )
    families = (
        _count_family_members(products)
        .selectExpr("family_id", "n - 1 AS n_rivals")
        .join(coefficients, "family_id")
    )

    valid_lines = (
        get_latest_lines(plan_lines)
        .filter(response.is_within_grid("price_change_pct", settings))
        .join(members, "product")
    )
    change_columns = to_aliased_columns(
        log_ratio="ln(1 + price_change_pct)",
        own=response.revenue("(1 + price_change_pct)"),
    )
    valid_lines = materialize(
        valid_lines.select(
            "plan_id",
            "product",
            "family_id",
            "base",
            "cross_elasticity",
            *change_columns,
        )
    )
    plan_family_keys = ["plan_id", "family_id"]
    family_changes = materialize(
        valid_lines.groupBy(*plan_family_keys).agg(
            *to_aliased_columns(n="count(*)", moved="sum(log_ratio)")
        )
    )
    plans_per_family = materialize(
        family_changes.groupBy("family_id").agg(*to_aliased_columns(n="count(*)"))
    )
    shift_columns = to_aliased_columns(
        shift="moved / n_rivals",
        all_gain="aggregate(terms, 0D, (rest, c) -> (rest + c) * shift)",
    )
    index_shifts = salted_join(
        family_changes, families, ["family_id"], "plan_id", "left", plans_per_family
    )
    index_shifts = materialize(
        index_shifts.select(
            *plan_family_keys, "n", "moved", "n_rivals", "n_responding", *shift_columns
        )
    )

    family_effects = (
        salted_join(valid_lines, index_shifts, plan_family_keys, "product", "left")
        .groupBy(*plan_family_keys, "shift", "all_gain", "n_responding")
        .agg(
            *to_aliased_columns(
                n_used="count(*)",
                own_gain="sum(own - base)",
                inside="sum(own * expm1(cross_elasticity * (moved - log_ratio) / n_rivals))",
                counted_twice="coalesce(sum(base * expm1(cross_elasticity * shift)), 0D)",
                n_inside="count(cross_elasticity)",
            )
        )
    )
    # Force the unchanged members' gain to have the sign of the shift, regardless of rounding error in the subtraction.
    unchanged_members_gain = (
        "if(n_inside < n_responding, signum(shift) * abs(all_gain - counted_twice), 0D)"
    )
    plan_totals = family_effects.groupBy("plan_id").agg(
        *to_aliased_columns(
            n_used="sum(n_used)",
            own="sum(own_gain)",
            others=f"sum(coalesce(inside, 0D) + {unchanged_members_gain})",
        )
    )
    gain_columns = to_aliased_columns(
        own_gain=snap_to_zero("own"),
        cross_gain=snap_to_zero("others"),
        net_gain=snap_to_zero("own + others"),
    )
    return plan_totals.select("plan_id", "n_used", *gain_columns)
