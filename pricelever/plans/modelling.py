"""Modelling jobs that extend the per-product least-squares regression."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelever.operators import (
    attributes,
    causal,
    debiasing,
    demand,
    experiments,
    pooling,
    refits,
    scorecard,
)
from pricelever.operators.estimation import fit_rows, filter_reliable
from pricelever.operators.skew import materialize_by_key
from pricelever.plans.inputs import (
    HOLDOUT_START,
    clean_rows,
    current_estimates,
    observations,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources.tables import read_table
from pricelever.workspace import materialize


def controlled_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's elasticity, controlling for promotions and seasonality."""
    promotions_df = read_table(spark, data_dir, "promotions")
    return causal.fit_controlled_slopes(
        clean_rows(spark, data_dir), promotions_df, settings
    )


def instrumented_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's elasticity using unit cost as an instrumental variable for price."""
    unit_costs_df = read_table(spark, data_dir, "unit_costs")
    return causal.fit_instrumented_slopes(
        clean_rows(spark, data_dir), unit_costs_df, settings
    )


def debiased_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's elasticity after ML models partial out season, promotion and merchant effects."""
    promotions_df, catalog_df = (
        read_table(spark, data_dir, name) for name in ("promotions", "product_catalog")
    )
    return debiasing.fit_debiased_slopes(
        clean_rows(spark, data_dir), promotions_df, catalog_df, settings
    )


def price_test_elasticity(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate elasticities from randomised price tests and compare each with the observational estimate."""
    estimates_df = current_estimates(spark, data_dir, release_dir, settings)
    return experiments.compare_with_observational(
        read_table(spark, data_dir, "price_tests"), estimates_df
    )


def price_test_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List products whose elasticity only a price test can identify, with their revenue and the required test size."""
    return experiments.find_test_candidates(
        clean_rows(spark, data_dir),
        read_table(spark, data_dir, "price_tests"),
        settings,
    )


def best_known_elasticity(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select one elasticity per catalogue product, from its price tests, its observations or its product family."""
    catalog_df, price_tests_df = (
        read_table(spark, data_dir, name) for name in ("product_catalog", "price_tests")
    )
    estimates_df = current_estimates(spark, data_dir, release_dir, settings)
    return experiments.select_best_elasticities(
        catalog_df, price_tests_df, estimates_df, settings
    )


def estimator_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark the estimation methods, using conclusive price tests as ground truth."""
    promotions_df, unit_costs_df = (
        read_table(spark, data_dir, name) for name in ("promotions", "unit_costs")
    )
    projected_df = clean_rows(spark, data_dir).select(
        "product", "category", "observed_at", "price", "demand"
    )
    clean_df = materialize_by_key(projected_df, ["product"])
    estimates_df = materialize(fit_rows(clean_df, settings))
    estimates_by_method = {
        "plain": estimates_df,
        "reliable": filter_reliable(estimates_df),
        "controlled": causal.fit_controlled_slopes(clean_df, promotions_df, settings),
        "instrumented": causal.fit_instrumented_slopes(
            clean_df, unit_costs_df, settings
        ).filter("NOT weak_instrument"),
        "pooled": pooling.fit_partially_pooled_slopes(estimates_df).selectExpr(
            "product", "pooled_elasticity AS elasticity"
        ),
    }
    return scorecard.compare_methods(
        estimates_by_method,
        experiments.pool_conclusive_tests(read_table(spark, data_dir, "price_tests")),
    )


def category_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate one pooled elasticity per category, as a fallback for noisy product slopes."""
    return pooling.fit_pooled_slopes(fit_rows(clean_rows(spark, data_dir), settings))


def two_way_fixed_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each category's elasticity with product and month fixed effects."""
    return pooling.fit_two_way_fixed_effects(clean_rows(spark, data_dir), settings)


def partial_pooling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Shrink the estimates of products with little data towards their category's elasticity."""
    return pooling.fit_partially_pooled_slopes(
        fit_rows(clean_rows(spark, data_dir), settings)
    )


def outlier_resistant_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit every product with Huber regression to reduce the influence of spikes in impressions."""
    return refits.fit_huber_slopes(clean_rows(spark, data_dir), settings)


def count_model_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit every product with Poisson regression, which retains zero-demand rows."""
    return refits.fit_poisson_slopes(observations(spark, data_dir), settings)


def demand_model(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Train a demand model on price, promotion and season before `split`, and predict demand from that date on."""
    return demand.forecast(
        clean_rows(spark, data_dir), read_table(spark, data_dir, "promotions"), split
    )


def cold_start_elasticity(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict an elasticity for new or unidentified products from their catalogue attributes."""
    estimates_df = current_estimates(spark, data_dir, release_dir, settings)
    return attributes.predict_elasticities(
        read_table(spark, data_dir, "product_catalog"), estimates_df, settings
    )


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories from product titles, so that those products can be included in category reports."""
    return attributes.predict_categories(clean_rows(spark, data_dir))
