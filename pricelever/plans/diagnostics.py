"""Jobs that assess the stability and uncertainty of the estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelever.operators import advice, bootstrap, diagnostics, history, listings
from pricelever.operators.estimation import fit_rows
from pricelever.plans.inputs import HOLDOUT_START, clean_rows, observations
from pricelever.settings import DEFAULTS, Settings

DRIFT_SPLIT = date(2025, 1, 1)


def rolling_elasticity(
    spark: SparkSession, data_dir: str, months: int = 6, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's elasticity monthly over a trailing window."""
    return history.fit_rolling_windows(clean_rows(spark, data_dir), months, settings)


def estimate_drift(
    spark: SparkSession,
    data_dir: str,
    split: date = DRIFT_SPLIT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find products whose elasticity shifted at `split`, or that entered or left the fitted set."""
    return history.compute_drift(clean_rows(spark, data_dir), split, settings)


def slope_significance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each slope against zero while controlling the false discovery rate across the catalogue."""
    return diagnostics.compute_significance(
        fit_rows(clean_rows(spark, data_dir).drop("category"), settings)
    )


def clustered_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute confidence intervals robust to heteroskedasticity and within-month correlation."""
    return diagnostics.compute_clustered_intervals(
        clean_rows(spark, data_dir), settings
    )


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bootstrap confidence intervals for the reliable slopes."""
    return bootstrap.compute_bootstrap_intervals(clean_rows(spark, data_dir), settings)


def leave_one_out_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find reliable estimates that are sensitive to removing a single observation."""
    return diagnostics.compute_leave_one_out_ranges(
        clean_rows(spark, data_dir), settings
    )


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    split: date = HOLDOUT_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether models fitted on data before `split` predict later demand better than a baseline without price."""
    return diagnostics.backtest(clean_rows(spark, data_dir), split, settings)


def advice_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether point-in-time estimates predicted how revenue moved after merchants' actual price changes."""
    return advice.backtest(observations(spark, data_dir), settings)


def duplicate_listings(
    spark: SparkSession,
    data_dir: str,
    min_shared_percent: int = listings.MIN_SHARED_PERCENT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find fitted products double-counted because they duplicate another listing's data, and pick the canonical one."""
    clean_df = clean_rows(spark, data_dir).drop("category")
    non_skewed_df, skewed_df = listings.split_clean_rows_by_skew(clean_df)
    estimates_df = fit_rows(non_skewed_df, settings)
    if skewed_df is not None:
        estimates_df = estimates_df.union(fit_rows(skewed_df, settings))
    return listings.find_duplicate_groups(
        non_skewed_df, estimates_df, min_shared_percent, skewed_df
    )
