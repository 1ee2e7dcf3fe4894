"""Price plans: lists of proposed price changes in which later lines supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions import response
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, is_finite
from pricelever.operators.estimation import filter_reliable
from pricelever.operators.ordering import first_per_key
from pricelever.operators.scenarios import with_outcome
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

LINE_KEYS = ("plan_id", "product")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently submitted line for each plan and product."""
    lines_with_product = lines.filter("product IS NOT NULL")
    return first_per_key(
        lines_with_product, LINE_KEYS, [desc("submitted_at"), desc("line_id")]
    )


def fold_revisions(lines: DataFrame) -> DataFrame:
    """Keep the latest line per key, like `get_latest_lines`, and sum `n_versions`. Input lines must be distinct."""
    aggregated = lines.groupBy(*LINE_KEYS).agg(
        *to_aliased_columns(
            latest="max(struct(submitted_at, line_id, price_change_pct))",
            n_versions="sum(n_versions)",
        )
    )
    return aggregated.select(
        *LINE_KEYS,
        "latest.line_id",
        "latest.price_change_pct",
        "latest.submitted_at",
        "n_versions",
    )


def _with_estimates(lines: DataFrame, estimates: DataFrame) -> DataFrame:
    # Materializing the estimates lets AQE split the skewed partition of a product that appears in most plans.
    return get_latest_lines(lines).join(materialize(estimates), "product", "left")


def validate_lines(
    lines: DataFrame, fits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the latest lines, setting `status` to the first failed check or 'ok'."""
    estimate_lookup = fits.select(
        "product",
        "elasticity",
        "elastic",
        "reliable",
        "avg_price",
        "min_price",
        "max_price",
    )
    status = f"""CASE
        WHEN price_change_pct IS NULL OR NOT {is_finite("price_change_pct")} THEN 'bad_change'
        WHEN NOT {response.is_within_grid("price_change_pct", settings)} THEN 'out_of_range'
        WHEN reliable IS NULL THEN 'no_estimate'
        WHEN NOT reliable THEN 'unreliable'
        WHEN new_price < min_price OR new_price > max_price THEN 'extrapolated'
        ELSE 'ok'
    END"""
    return with_outcome(_with_estimates(lines, estimate_lookup)).select(
        *LINE_KEYS, "line_id", *to_aliased_columns(status=status)
    )


def compute_revenue_totals(
    lines: DataFrame, estimates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each plan's base and projected revenue over its latest lines with a reliable estimate and in-range change."""
    estimate_lookup = filter_reliable(estimates).select(
        "product", "elasticity", "avg_price", "avg_demand"
    )
    flagged = add_derived_columns(
        _with_estimates(lines, estimate_lookup),
        used=f"elasticity IS NOT NULL AND {response.is_within_grid('price_change_pct', settings)}",
    )
    totals = flagged.groupBy("plan_id").agg(
        *to_aliased_columns(
            n_lines="count(*)",
            n_used="count_if(used)",
            before=f"sum(if(used, {response.BASE_REVENUE}, 0D))",
            after=f"sum(if(used, {response.revenue('(1 + price_change_pct)')}, 0D))",
        )
    )
    return add_derived_columns(
        totals,
        base_revenue=snap_to_zero("before"),
        new_revenue=snap_to_zero("after"),
        revenue_change_pct=snap_to_zero("(try_divide(after, before) - 1) * 100"),
    ).drop("before", "after")
