"""Jobs that score what-if requests and evaluate price plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricelever.operators import history, price_plans, scenarios
from pricelever.operators.estimation import ESTIMATE_FIELDS
from pricelever.plans.inputs import (
    clean_rows,
    current_estimates,
    ranged_estimates,
    load_estimates,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources.release import ReleaseStore
from pricelever.sources.tables import read_table, write_table


def what_if(
    spark: SparkSession,
    release_dir: str,
    product: str,
    change: float = DEFAULTS.default_change,
) -> DataFrame:
    """Return a product's stored estimate and the outcome of a fractional price change; empty for an unknown product."""
    estimate = (
        ReleaseStore(spark, release_dir)
        .current()
        .estimates()
        .filter(col("product") == product)
    )
    return scenarios.with_outcome(
        estimate.withColumn("price_change_pct", lit(float(change)))
    )


def lookup_estimates(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fetch the stored estimate for each requested product."""
    estimates = load_estimates(spark, data_dir, release_dir, settings)
    requests = read_table(spark, data_dir, "whatif_requests")
    return scenarios.join_estimates(requests, estimates).select(
        "request_id", "product", *ESTIMATE_FIELDS
    )


def score_price_plans(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score plan lines against the stored estimates, writing unmatched lines to `output_dir`/unscored_lines."""
    estimates = load_estimates(spark, data_dir, release_dir, settings)
    plan_lines = read_table(spark, data_dir, "price_plans").drop("submitted_at")
    write_table(
        scenarios.get_unmatched_requests(plan_lines, estimates),
        output_dir,
        "unscored_lines",
    )
    return scenarios.score(plan_lines, estimates)


def scenario_report(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute dashboard metrics at every price grid point for each product with a reliable estimate."""
    return scenarios.build_scenario_report(
        load_estimates(spark, data_dir, release_dir, settings), settings
    )


def revenue_curves(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute revenue curves over the full range of price changes for products with reliable estimates."""
    return scenarios.compute_revenue_curves(
        load_estimates(spark, data_dir, release_dir, settings), settings
    )


def scenario_uncertainty(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propagate confidence intervals to revenue to distinguish safe discounts from uncertain ones."""
    return scenarios.compute_discount_uncertainty(
        current_estimates(spark, data_dir, release_dir, settings), settings
    )


def plan_line_checks(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the current lines of every price plan before their scores are used."""
    estimates = ranged_estimates(spark, data_dir, release_dir, settings)
    return price_plans.validate_lines(
        read_table(spark, data_dir, "price_plans"), estimates, settings
    )


def plan_revenue_totals(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the expected revenue impact by price plan."""
    estimates = current_estimates(spark, data_dir, release_dir, settings)
    return price_plans.compute_revenue_totals(
        read_table(spark, data_dir, "price_plans"), estimates, settings
    )


def point_in_time_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score historical requests against the monthly estimates as of request time, avoiding look-ahead bias."""
    requests = read_table(spark, data_dir, "whatif_requests")
    return history.score_as_of(requests, clean_rows(spark, data_dir), settings)
