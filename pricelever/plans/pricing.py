"""Price optimization jobs."""

from pyspark.sql import DataFrame, SparkSession

from pricelever.operators import (
    competitors,
    discounts,
    family_index,
    family_pricing,
    margins,
    promotions,
    substitutes,
)
from pricelever.plans.inputs import clean_rows, current_estimates, ranged_estimates
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources.tables import read_table


def discount_winners(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank products with reliable estimates by revenue gain at the default 10% discount."""
    return discounts.rank_by_discount_gain(
        current_estimates(spark, data_dir, release_dir, settings, categories=True),
        settings,
    )


def top_discounts_by_category(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top five products per category by absolute revenue gain from a discount."""
    estimates = current_estimates(
        spark, data_dir, release_dir, settings, categories=True
    )
    return discounts.rank_top_by_category(estimates, settings)


def targeted_vs_blanket_discount(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare discounting all products with discounting only elastic products."""
    estimates = current_estimates(
        spark, data_dir, release_dir, settings, categories=True
    )
    return discounts.compare_discount_strategies(estimates, settings)


def price_recommendations(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend discount, hold or raise for each product, within its observed price range."""
    return discounts.recommend_price_changes(
        ranged_estimates(spark, data_dir, release_dir, settings), settings
    )


def discount_budget_allocation(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    budget_share: float = 0.05,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate a markdown budget, given as a share of revenue, to maximize revenue gain."""
    estimates = current_estimates(spark, data_dir, release_dir, settings)
    return discounts.allocate_budget(estimates, budget_share, settings)


def margin_best_prices(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the margin-maximizing price change at current unit cost for each product with a reliable estimate."""
    estimates = current_estimates(spark, data_dir, release_dir, settings)
    return margins.find_optimal_prices(
        estimates, read_table(spark, data_dir, "unit_costs"), settings
    )


def discount_break_even(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the largest discount that still breaks even on margin."""
    estimates = current_estimates(spark, data_dir, release_dir, settings)
    return margins.compute_break_even_discounts(
        estimates, read_table(spark, data_dir, "unit_costs")
    )


def _load_family_monthly_series(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    catalog = read_table(spark, data_dir, "product_catalog")
    return substitutes.build_monthly_series(
        clean_rows(spark, data_dir), catalog, settings
    )


def cross_price_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's cross-price elasticity with respect to each substitute in its family."""
    return substitutes.fit_cross_effects(
        _load_family_monthly_series(spark, data_dir, settings)
    )


def discount_cannibalization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's gain from a discount, net of revenue cannibalized from its substitutes."""
    return substitutes.compute_cannibalization(
        _load_family_monthly_series(spark, data_dir, settings), settings
    )


def family_index_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's demand elasticity with respect to the price index of its substitutes."""
    return family_index.fit_index_elasticities(
        _load_family_monthly_series(spark, data_dir, settings)
    )


def plan_cannibalization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each plan's total revenue gain, net of its positive and negative effects on substitutes."""
    plan_lines = read_table(spark, data_dir, "price_plans")
    return family_index.compute_plan_effects(
        plan_lines, _load_family_monthly_series(spark, data_dir, settings), settings
    )


def family_price_optimization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly optimize each family's price changes to maximize margin after cannibalization."""
    unit_costs = read_table(spark, data_dir, "unit_costs")
    return family_pricing.optimize_family_prices(
        _load_family_monthly_series(spark, data_dir, settings), unit_costs, settings
    )


def promotion_payoff(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure each past promotion's effect on price, demand and revenue, adjusted for monthly category variation."""
    estimates = current_estimates(
        spark, data_dir, release_dir, settings, categories=True
    )
    return promotions.compute_promotion_lift(
        clean_rows(spark, data_dir),
        read_table(spark, data_dir, "promotions"),
        estimates,
    )


def competitor_price_gaps(
    spark: SparkSession, data_dir: str, life_days: int = competitors.QUOTE_TTL_DAYS
) -> DataFrame:
    """Compute daily gaps between each merchant's price and competitors' latest prices for the same product."""
    return competitors.compute_price_gaps(clean_rows(spark, data_dir), life_days)
