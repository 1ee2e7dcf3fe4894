"""Analyse randomised price tests, apply their results and plan new tests."""

from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double, is_finite_positive
from pricelever.functions.response import BASE_REVENUE
from pricelever.operators.estimation import fit_groups, filter_reliable
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

ARMS = ("control", "treatment")
MIN_READINGS_PER_ARM = 2
MIN_LOG_PRICE_GAP = 1e-6
# A product's tests are conclusive once their pooled standard error is at or below this threshold.
TARGET_STDERR = 0.5


def compute_test_results(readings: DataFrame) -> DataFrame:
    """Compute each test's elasticity, or null if its arms have equal prices or either arm had no demand.

    The standard error is derived from the log ratio of the arms' mean demands using the delta method.
    """
    valid_readings = readings.filter(
        f"{is_finite_positive('price')} AND demand >= 0"
    ).distinct()
    metrics = {
        "n": "count(*)",
        "price": "avg(price)",
        "demand": "avg(demand)",
        "variance": "var_samp(demand)",
    }
    arm_aggs = {
        f"{name}_{arm}": f"{agg_expr} FILTER (WHERE arm = '{arm}')"
        for arm in ARMS
        for name, agg_expr in metrics.items()
    }
    arm_stats = valid_readings.groupBy("test_id", "product").agg(
        *to_aliased_columns(**arm_aggs)
    )
    log_ratio_variance = " + ".join(
        f"variance_{arm} / n_{arm} / pow(demand_{arm}, 2)" for arm in ARMS
    )
    tests = add_derived_columns(
        arm_stats.filter(f"least(n_control, n_treatment) >= {MIN_READINGS_PER_ARM}"),
        gap="ln(price_treatment / price_control)",
        readable=f"abs(gap) >= {double(MIN_LOG_PRICE_GAP)} AND demand_control > 0 AND demand_treatment > 0",
        slope="if(readable, ln(demand_treatment / demand_control) / gap, NULL)",
        error=f"if(readable, sqrt({log_ratio_variance}) / abs(gap), NULL)",
    )
    result_columns = to_aliased_columns(
        elasticity=snap_to_zero("slope"), stderr=snap_to_zero("error")
    )
    return tests.select(
        "test_id", "product", "n_control", "n_treatment", *result_columns
    )


def compare_with_observational(readings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join each test result to the product's observational estimate, if it has one."""
    tests = compute_test_results(readings)
    # Materialize the estimates so adaptive query execution can split partitions skewed by heavily tested products.
    observational = materialize(
        estimates.select(
            "product", *to_aliased_columns(observed_elasticity="elasticity")
        )
    )
    return tests.join(observational, "product", "left").select(
        *tests.columns, "observed_elasticity"
    )


def pool_conclusive_tests(readings: DataFrame) -> DataFrame:
    """Return the inverse-variance weighted `tested_elasticity` of products whose pooled tests meet `TARGET_STDERR`."""
    weighted = add_derived_columns(
        compute_test_results(readings).filter("stderr > 0"), weight="pow(stderr, -2)"
    )
    pooled_aggs = to_aliased_columns(
        tested_elasticity="sum(weight * elasticity) / sum(weight)",
        total_weight="sum(weight)",
    )
    conclusive = (
        weighted.groupBy("product")
        .agg(*pooled_aggs)
        .filter(f"total_weight >= {double(TARGET_STDERR**-2)}")
    )
    return conclusive.drop("total_weight")


def select_best_elasticities(
    catalog: DataFrame,
    readings: DataFrame,
    estimates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select the elasticity with the strongest available `evidence` for every product in `catalog`.

    The order of precedence is price tests, the product's own reliable estimate, then its family's median reliable estimate.
    A tested elasticity outside the reliable slope bounds is still returned, with `plausible` set to false.
    """
    own_estimates = filter_reliable(estimates).select(
        "product", *to_aliased_columns(own_elasticity="elasticity")
    )
    catalog_products = catalog.select("product", "family_id")
    products = materialize(
        catalog_products.join(pool_conclusive_tests(readings), "product", "left").join(
            own_estimates, "product", "left"
        )
    )
    families = products.groupBy("family_id").agg(
        *to_aliased_columns(n="count(*)", family_elasticity="median(own_elasticity)")
    )
    evidence_expr = """CASE
        WHEN tested_elasticity IS NOT NULL THEN 'price_tests'
        WHEN own_elasticity IS NOT NULL THEN 'observations'
        WHEN family_elasticity IS NOT NULL THEN 'family'
        ELSE 'none'
    END"""
    result_columns = to_aliased_columns(
        evidence=evidence_expr,
        elasticity="coalesce(tested_elasticity, own_elasticity, family_elasticity)",
        plausible=f"elasticity >= {double(settings.min_slope)} AND elasticity <= {double(settings.max_slope)}",
    )
    return salted_join(
        products, materialize(families), ["family_id"], "product", "left"
    ).select("product", *result_columns)


def find_test_candidates(
    observations: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fitted products with neither a reliable estimate nor conclusive tests, along with their base revenue.

    `readings_per_arm` is the sample size needed for a test of the default change to reach `TARGET_STDERR`,
    assuming demand has the same variance in test readings as in past observations.
    """
    product_stats = compute_statistics(
        observations, ["product"], settings, demand_spread="stddev_samp(demand)"
    )
    candidates = (
        fit_groups(product_stats, settings)
        .filter("NOT reliable")
        .join(pool_conclusive_tests(readings), "product", "left_anti")
    )
    target_log_ratio_error = (
        f"{double(TARGET_STDERR)} * ln({double(1 + settings.default_change)})"
    )
    sample_size = (
        f"ceil(2 * pow(demand_spread / mean_demand / ({target_log_ratio_error}), 2))"
    )
    return candidates.select(
        "product",
        "elasticity",
        *to_aliased_columns(
            base_revenue=BASE_REVENUE,
            readings_per_arm=f"greatest({sample_size}, {MIN_READINGS_PER_ARM})",
        ),
    )
