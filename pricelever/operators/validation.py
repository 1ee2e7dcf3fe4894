"""Validation rules that a stored release must pass before it is used for pricing."""

from functools import reduce

from pyspark.sql import DataFrame

from pricelever.functions.formulas import to_aliased_columns
from pricelever.functions.numbers import double
from pricelever.operators.estimation import is_reliable, filter_reliable
from pricelever.operators.scenarios import score_default_change
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings


def _evaluate_rule(name: str, df: DataFrame, predicate: str) -> DataFrame:
    """Return a one-row check result. A null predicate counts as a failure, and empty input fails the check."""
    counts_df = df.agg(
        *to_aliased_columns(
            n_checked="count(*)", n_failed=f"count(*) - count_if({predicate})"
        )
    )
    return counts_df.select(
        *to_aliased_columns(check_name=f"'{name}'"),
        "*",
        *to_aliased_columns(passed="n_checked > 0 AND n_failed = 0"),
    )


def check_release(
    estimates_df: DataFrame,
    summary_df: DataFrame,
    clean_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the stored values against `clean_df` without refitting, and return one row per rule."""
    support_df = compute_statistics(clean_df, ["product"], settings).select(
        "product", "qualifies"
    )
    reliable_df = filter_reliable(estimates_df).select(
        *to_aliased_columns(slope="elasticity", exact_r2="nanvl(r2, NULL)")
    )
    bounds = map(double, (settings.min_r2, settings.min_slope, settings.max_slope))
    checks = [
        _evaluate_rule(
            "qualification",
            estimates_df.join(support_df, "product", "left"),
            "qualifies",
        ),
        _evaluate_rule("reliable_bounds", reliable_df, is_reliable(*bounds)),
        _evaluate_rule(
            "discount_lifts_demand",
            score_default_change(estimates_df, settings),
            "demand_change_pct > 0",
        ),
        _evaluate_rule(
            "summary",
            summary_df,
            "reliable_products >= 1 AND median_reliable_elasticity < 0",
        ),
    ]
    return reduce(DataFrame.union, checks)
