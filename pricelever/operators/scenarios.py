"""What-if analysis of the effect of price changes on demand and revenue.

All functions use the published, rounded estimates, so a result can be checked by hand against the
stored table. `price_change_pct` is a fraction (-0.1 is a 10% discount); the results are in percent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelever.functions import response
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import double, is_finite, round_half_even
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.skew import salted_join
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

OUTCOME_COLUMNS = ("new_price", "demand_change_pct", "revenue_change_pct")
SCORE_COLUMNS = ("elasticity", "classification", *OUTCOME_COLUMNS)


def join_estimates(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Inner-join each request to its product's estimate.

    With stored estimates both sides are plain scans, which is the plan shape adaptive query execution (AQE)
    needs to broadcast a small catalogue or split a skewed partition.
    """
    return requests.join(estimates, "product")


def get_unmatched_requests(requests: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the requests that `join_estimates` drops, including those with a null product."""
    return requests.join(estimates, "product", "left_anti")


def with_outcome(scenarios: DataFrame) -> DataFrame:
    """Add the classification and outcome columns to rows with an estimate and a `price_change_pct`.

    All outcome columns are null if the change is not a finite number or any of them overflows.
    """
    unrounded_exprs = {
        "exact_ratio": response.price_ratio("price_change_pct"),
        "exact_price": "avg_price * exact_ratio",
        "exact_demand": response.demand_change_pct("exact_ratio"),
        "exact_revenue": response.revenue_change_pct("exact_ratio"),
        "exact_finite": " AND ".join(
            map(
                is_finite,
                ("price_change_pct", "exact_price", "exact_demand", "exact_revenue"),
            )
        ),
    }
    return add_derived_columns(
        add_derived_columns(scenarios, **unrounded_exprs),
        classification="CASE WHEN elastic THEN 'elastic' WHEN NOT elastic THEN 'inelastic' END",
        new_price=f"if(exact_finite, {round_half_even('exact_price', 2)}, NULL)",
        demand_change_pct=f"if(exact_finite, {round_half_even('exact_demand', 1)}, NULL)",
        revenue_change_pct=f"if(exact_finite, {round_half_even('exact_revenue', 1)}, NULL)",
    ).drop(*unrounded_exprs)


def score(changes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Score every proposed change whose product has an estimate, reliable or not."""
    matched = join_estimates(
        changes, estimates.select("product", "elasticity", "elastic", "avg_price")
    )
    return with_outcome(matched).select(*changes.columns, *SCORE_COLUMNS)


def with_default_change(
    requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill null `price_change_pct` values with the default price change."""
    change_col = expr(f"coalesce(price_change_pct, {double(settings.default_change)})")
    return requests.withColumn("price_change_pct", change_col)


def score_requests(
    requests: DataFrame, estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one result per request, with a `status` indicating whether it could be scored.

    Hot products are salted explicitly because Spark disables AQE in stateful streaming queries.
    """
    requests = materialize(with_default_change(requests, settings))
    request_counts = materialize(
        requests.groupBy("product").agg(*to_aliased_columns(n="count(*)"))
    )
    scored = with_outcome(
        salted_join(
            requests, estimates, ["product"], "request_id", "left", request_counts
        )
    )
    status = """CASE
        WHEN elasticity IS NULL THEN 'unknown_product' WHEN new_price IS NULL THEN 'bad_change' ELSE 'scored'
    END"""
    return scored.select(
        "request_id",
        "product",
        "price_change_pct",
        *to_aliased_columns(status=status),
        "reliable",
        *SCORE_COLUMNS,
    )


def score_default_change(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every reliable estimate at the default price change."""
    return with_outcome(
        add_derived_columns(
            filter_reliable(estimates), price_change_pct=double(settings.default_change)
        )
    )


def score_grid(estimates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score every reliable estimate at each `change_points` value in the price grid."""
    scenarios = add_derived_columns(
        filter_reliable(estimates),
        change_points=f"explode({response.price_grid(settings)})",
    )
    return with_outcome(
        add_derived_columns(scenarios, price_change_pct="change_points / 100D")
    )


def build_scenario_report(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute dashboard metrics for every reliable product and price change in the grid."""
    return score_grid(estimates, settings).select(
        "product",
        "change_points",
        "price_change_pct",
        *to_aliased_columns(direction="if(change_points < 0, 'discount', 'increase')"),
        "elasticity",
        "ci_low",
        "ci_high",
        "r2",
        "avg_price",
        "classification",
        *OUTCOME_COLUMNS,
    )


def compute_revenue_curves(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each reliable product's revenue response at evenly spaced price changes across the grid."""
    low = settings.lowest_points / 100
    high = settings.highest_points / 100
    last_step = settings.curve_steps - 1
    change_expr = f"step * {double((high - low) / last_step)} + {double(low)}"
    points = add_derived_columns(
        add_derived_columns(
            filter_reliable(estimates), step=f"explode(sequence(0, {last_step}))"
        ),
        price_change_pct=f"if(step = {last_step}, {double(high)}, {change_expr})",
        exact_revenue=response.revenue_change_pct("(1 + price_change_pct)"),
    )
    return points.select(
        "product",
        "step",
        "price_change_pct",
        *to_aliased_columns(revenue_change_pct=round_half_even("exact_revenue", 1)),
    )


def compute_discount_uncertainty(
    estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the default discount's revenue effect at each reliable estimate and both of its confidence bounds."""
    ratio = double(1 + settings.default_change)
    slopes = {
        "revenue_low_pct": "ci_high",
        "revenue_change_pct": "elasticity",
        "revenue_high_pct": "ci_low",
    }
    unrounded = add_derived_columns(
        filter_reliable(estimates),
        **{
            name: response.revenue_change_pct(ratio, slope)
            for name, slope in slopes.items()
        },
        verdict="CASE WHEN ci_high < -1 THEN 'gain' WHEN ci_low > -1 THEN 'loss' ELSE 'uncertain' END",
    )
    return unrounded.select(
        "product",
        "elasticity",
        *to_aliased_columns(**{name: round_half_even(name, 1) for name in slopes}),
        "verdict",
    )
