"""Fit ln(demand) = a + b ln(price) for every product. The slope b is its price elasticity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import EPSILON, snap_to_zero, double, round_half_even
from pricelever.operators.cleaning import clean
from pricelever.operators.tallies import (
    merge_partial_stats,
    compute_statistics,
    compute_partial_stats,
)
from pricelever.settings import DEFAULTS, Settings

# Fields published for each product, in addition to its title.
ESTIMATE_FIELDS = {
    "elasticity": "DOUBLE",
    "ci_low": "DOUBLE",
    "ci_high": "DOUBLE",
    "r2": "DOUBLE",
    "n": "BIGINT",
    "avg_price": "DOUBLE",
    "avg_demand": "DOUBLE",
    "category": "STRING",
    "well_fit": "BOOLEAN",
    "elastic": "BOOLEAN",
    "reliable": "BOOLEAN",
}
ESTIMATE_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {"product": "STRING", **ESTIMATE_FIELDS}.items()
)
# Stored with each estimate to detect extrapolation beyond the observed price range.
PRICE_RANGE_FIELDS = {"min_price": "DOUBLE", "max_price": "DOUBLE"}
REGRESSION_COLUMNS = ("n", "elasticity", "ci_low", "ci_high", "r2", "reliable")

PRICE_VARIES = "(ln(max_price) > ln(min_price))"


def fit_least_squares(group_stats: DataFrame, degrees: str = "n - 2") -> DataFrame:
    """Add the unrounded `slope`, `exact_r2` and `stderr`, given centred sums and `flat_demand`.

    Constant demand needs an explicit flag because floating-point error leaves its sum of squares
    slightly off zero, which would give an arbitrary R-squared.
    """
    return add_derived_columns(
        group_stats,
        slope="if(flat_demand, 0D, coalesce(try_divide(sxy, sxx), 0D))",
        exact_r2="least(coalesce(try_divide(slope * sxy, syy), 0D), 1D)",
        stderr=f"if(flat_demand, 0D, coalesce(sqrt(try_divide((1 - exact_r2) * syy, sxx * ({degrees}))), 0D))",
    )


def with_ols_fit(group_stats: DataFrame) -> DataFrame:
    """Add the ordinary least squares fit to each group's statistics."""
    return fit_least_squares(
        add_derived_columns(group_stats, flat_demand="ln(max_demand) = ln(min_demand)")
    )


def is_reliable(min_r2: str, min_slope: str, max_slope: str) -> str:
    """Build a SQL predicate for a good fit with a plausible negative slope. This is not a significance test."""
    return f"(exact_r2 >= {min_r2} AND slope >= {min_slope} AND slope <= {max_slope})"


def with_quality_flags(fits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the `well_fit`, `elastic` and `reliable` flags, all evaluated on unrounded values."""
    min_r2 = double(settings.min_r2)
    return add_derived_columns(
        fits,
        well_fit=f"exact_r2 >= {min_r2}",
        elastic=f"abs(slope) > {double(settings.elastic_threshold)}",
        reliable=is_reliable(
            min_r2, double(settings.min_slope), double(settings.max_slope)
        ),
    )


def with_confidence_interval(
    fits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `slope_low` and `slope_high`, the unrounded confidence interval bounds."""
    margin_of_error = f"{double(settings.critical_value)} * stderr"
    return add_derived_columns(
        fits,
        slope_low=f"slope - {margin_of_error}",
        slope_high=f"slope + {margin_of_error}",
    )


def fit_groups(group_stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the qualifying groups, returning both the rounded output values and the unrounded ones."""
    fits = with_ols_fit(group_stats.filter(f"qualifies AND {PRICE_VARIES}"))
    estimates = add_derived_columns(
        with_confidence_interval(with_quality_flags(fits, settings), settings),
        elasticity=round_half_even("slope", 4),
        ci_low=round_half_even("slope_low", 4),
        ci_high=round_half_even("slope_high", 4),
        r2=round_half_even("exact_r2", 4),
        avg_price=round_half_even("mean_price", 2),
        avg_demand=round_half_even("mean_demand", 2),
    )
    category_expr = (
        "coalesce(category, '')" if "category" in group_stats.columns else "''"
    )
    return estimates.withColumn("category", expr(category_expr))


def fit_partial_stats(
    partial_stats: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("product",),
    **extra_aggs: str,
) -> DataFrame:
    """Merge partial statistics by `keys` and fit each group, including any `extra_aggs` computed in the merge."""
    return fit_groups(
        merge_partial_stats(partial_stats, keys, settings, **extra_aggs), settings
    )


def fit_rows(
    observations: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("product",),
) -> DataFrame:
    """Fit cleaned observations by `keys` in one scan. Dropping an unneeded category column first saves a shuffle."""
    group_keys = [*keys, "category"] if "category" in observations.columns else keys
    return fit_partial_stats(
        compute_partial_stats(observations, group_keys, settings), settings, keys
    )


def estimate(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean raw observations and return one estimate per product with enough data."""
    return fit_rows(clean(raw), settings).select("product", *ESTIMATE_FIELDS)


def filter_reliable(estimates: DataFrame) -> DataFrame:
    """Return the estimates that are reliable enough for pricing decisions."""
    return estimates.filter("reliable")


def fit_all_slopes(observations: DataFrame) -> DataFrame:
    """Return the unrounded fit for every product with any price variation, regardless of sample size."""
    fits = with_ols_fit(
        compute_statistics(observations, ["product"], DEFAULTS).filter(PRICE_VARIES)
    )
    return fits.select(
        "product",
        "n",
        *to_aliased_columns(
            elasticity=snap_to_zero("slope"),
            stderr=f"if(1 - exact_r2 <= {double(EPSILON)}, 0D, {snap_to_zero('stderr')})",
            r2=snap_to_zero("exact_r2"),
        ),
    )
