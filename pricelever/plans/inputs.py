"""Input loaders shared by most jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelever.operators.cleaning import clean
from pricelever.operators.estimation import PRICE_RANGE_FIELDS, estimate, fit_rows
from pricelever.settings import Settings
from pricelever.sources.release import Release, ReleaseStore
from pricelever.sources.tables import read_table

# Default start date (inclusive) of the holdout period used to evaluate predictions.
HOLDOUT_START = date(2025, 7, 1)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel of price observations."""
    return read_table(spark, data_dir, "price_observations")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the panel, keeping only valid rows."""
    return clean(observations(spark, data_dir))


def open_release(
    spark: SparkSession, data_dir: str, release_dir: str | None, settings: Settings
) -> Release:
    """Return the current release in `release_dir` if set, otherwise a draft with estimates fitted on the panel."""
    if release_dir:
        return ReleaseStore(spark, release_dir).current()
    return Release.draft(spark).save(
        "estimates", fit_rows(clean_rows(spark, data_dir), settings)
    )


def load_estimates(
    spark: SparkSession, data_dir: str, release_dir: str | None, settings: Settings
) -> DataFrame:
    """Load the estimates from the release returned by `open_release`."""
    return open_release(spark, data_dir, release_dir, settings).estimates()


def ranged_estimates(
    spark: SparkSession, data_dir: str, release_dir: str | None, settings: Settings
) -> DataFrame:
    """Return estimates like `current_estimates`, including the minimum and maximum price used in each fit."""
    if release_dir:
        return ReleaseStore(spark, release_dir).current().estimates(*PRICE_RANGE_FIELDS)
    return fit_rows(clean_rows(spark, data_dir).drop("category"), settings)


def current_estimates(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None,
    settings: Settings,
    categories: bool = False,
) -> DataFrame:
    """Load estimates from `release_dir` if set, otherwise fit them. New fits have categories only if requested."""
    if release_dir:
        return ReleaseStore(spark, release_dir).current().estimates()
    raw_df = observations(spark, data_dir)
    return estimate(raw_df if categories else raw_df.drop("category"), settings)
