"""Reporting jobs for the product catalogue and the model card archive."""

from pyspark.sql import DataFrame, SparkSession

from pricelever.operators import cards, catalogue, qualification
from pricelever.operators.estimation import filter_reliable
from pricelever.plans.inputs import (
    clean_rows,
    current_estimates,
    observations,
    load_estimates,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources.tables import read_table


def list_products(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build sorted lists for product selectors: all fitted products, and those with reliable estimates."""
    return catalogue.build_product_listing(
        load_estimates(spark, data_dir, release_dir, settings)
    )


def reliable_estimates(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the estimates that are reliable enough for pricing decisions."""
    return filter_reliable(
        current_estimates(spark, data_dir, release_dir, settings, categories=True)
    )


def product_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each observed product does or does not have a reliable elasticity estimate."""
    return qualification.diagnose_products(observations(spark, data_dir), settings)


def unknown_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List products in what-if requests or price plans that have no estimate, with the reason."""
    requests, plan_lines = (
        read_table(spark, data_dir, name) for name in ("whatif_requests", "price_plans")
    )
    return qualification.find_unknown_products(
        requests, plan_lines, product_verdicts(spark, data_dir, settings)
    )


def category_summary(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the catalogue by category."""
    estimates = current_estimates(
        spark, data_dir, release_dir, settings, categories=True
    )
    return catalogue.summarize(estimates, ["category"])


def price_tier_summary(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the catalogue across ten price tiers to show whether premium products are less elastic."""
    return catalogue.summarize_price_tiers(
        current_estimates(spark, data_dir, release_dir, settings)
    )


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the catalogue summary's sensitivity to the qualification and reliability thresholds."""
    return catalogue.summarize_thresholds(clean_rows(spark, data_dir), settings)


def approx_elasticity_quantiles(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute approximate elasticity quantiles across the catalogue, at every fifth percentile."""
    return catalogue.compute_elasticity_quantiles(
        current_estimates(spark, data_dir, release_dir, settings)
    )


def read_model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived JSON model cards into a table of provenance and summary metrics."""
    return cards.summarize_cards(read_table(spark, data_dir, "model_cards"))


def model_card_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product rankings from the archived model cards."""
    return cards.extract_rankings(read_table(spark, data_dir, "model_cards"))


def model_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each dataset's published metrics change between consecutive runs."""
    return cards.history(read_table(spark, data_dir, "model_cards"))
