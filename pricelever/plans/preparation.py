"""Jobs that load, clean and profile observations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators import catalogue, cleaning, context, qualification
from pricelever.plans.inputs import clean_rows, observations
from pricelever.settings import DEFAULTS, STANDARD_COLUMNS, Columns, Settings
from pricelever.sources import archive, containers, extracts, files, fingerprints
from pricelever.sources.tables import read_table, table_path, write_table
from pricelever.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)


def read_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV extracts and read them into one raw panel; write rejections to `output_dir`/rejected."""
    files_df = read_table(spark, data_dir, "observation_files")
    parsed_df = extracts.read_extracts(
        spark, archive.restore_extracts(files_df, new_work_folder(spark, "extracts"))
    )
    # Extracts with null content have no file to read, but must still appear in the rejection report.
    missing_files_df = files_df.filter("csv_text IS NULL").withColumnRenamed(
        "file_id", "file"
    )
    records_df = materialize(
        parsed_df.withColumn("file", expr(archive.RESTORED_FILE_ID)).union(
            extracts.parse_texts(missing_files_df)
        )
    )
    rejected_df = write_table(
        extracts.get_rejections(records_df).hint("rebalance"), output_dir, "rejected"
    )
    log.info(
        "Rejected files and records: %s",
        dict(rejected_df.groupBy("reason").count().collect()),
    )
    return extracts.get_accepted_records(records_df).withColumnRenamed(
        "file", "file_id"
    )


def _build_archive_rows(records: DataFrame) -> DataFrame:
    """Project an archive's accepted records and rejections to the output schema."""
    records = add_derived_columns(
        records.filter("outcome IS NOT NULL OR status != 'ok'"),
        delivery=containers.source_file_expr("file"),
    )
    month_expr = "try_to_date(split_part(delivery, '/', -2), 'yyyy-MM')"
    return records.select(
        *to_aliased_columns(
            file="substring_index(delivery, '/', -1) || substring(file, length(delivery) + 1)",
            compression=extracts.compression_format_expr("delivery"),
            reason="nullif(coalesce(outcome, status), 'accepted')",
            kind="if(outcome = 'accepted', 'panel', 'rejected')",
            delivered_month=f"coalesce({month_expr}, raise_error(file || ' is not in a folder named after a month.'))",
        ),
        *extracts.PANEL_COLUMNS,
    )


def load_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    columns: Columns = STANDARD_COLUMNS,
) -> DataFrame:
    """Load plain and compressed CSV extracts from monthly subdirectories, such as `2025-03`, into one stored raw panel.

    A single write stores the panel and the rejections as the next version of the table `output_dir`/extracts,
    partitioned by `kind` and `delivered_month`. A corrupt file, or one outside a month directory, fails the job and
    leaves the previous version current. The panel is read back and returned, with the file name in `file`. Files
    inside a container inherit its month and `compression`.
    """
    with files.pack_small_files(spark):
        records_df = _build_archive_rows(
            extracts.Extracts.at(spark, archive_dir, columns, nested=True).records
        )
        stored_df = write_table(
            records_df, output_dir, "extracts", partitions=["kind", "delivered_month"]
        )
    rejection_counts_df = (
        stored_df.filter("kind = 'rejected'").groupBy("reason").count()
    )
    log.info("Rejected files and records: %s", dict(rejection_counts_df.collect()))
    return stored_df.filter("kind = 'panel'").select(
        "file", "delivered_month", "compression", *extracts.PANEL_COLUMNS
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and valid record count of each delivered extract."""
    files_df = read_table(spark, data_dir, "observation_files").withColumnRenamed(
        "file_id", "file"
    )
    return extracts.audit_files(extracts.parse_texts(files_df)).withColumnRenamed(
        "file", "file_id"
    )


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash every delivered extract and map duplicates to their first delivery."""
    return fingerprints.fingerprint_archive(
        read_table(spark, data_dir, "observation_files")
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid observations with numeric price and demand and their logarithms."""
    return cleaning.with_log_columns(
        clean_rows(spark, data_dir).select("obs_id", *extracts.PANEL_COLUMNS)
    )


def rejected_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows rejected by cleaning to `output_dir`/quarantine, with the reason, to help fix upstream feeds."""
    rejected_df = cleaning.get_rejected_rows(observations(spark, data_dir))
    columns = [
        "obs_id",
        "product",
        "price_text",
        "demand_text",
        "price",
        "demand",
        "reason",
    ]
    return write_table(rejected_df.select(*columns), output_dir, "quarantine")


def suspect_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rows that pass cleaning but are outliers for their product, as candidates for correction."""
    return qualification.find_outliers(clean_rows(spark, data_dir), settings)


def _load_prepared_panel(
    spark: SparkSession, data_dir: str, settings: Settings
) -> qualification.PreparedPanel:
    panel = qualification.prepare_panel(observations(spark, data_dir), settings)
    log.info(
        "%d products with %d rows qualify",
        panel.qualifying_products,
        panel.qualifying_rows,
    )
    return panel


def prepare_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clean panel with a flag for whether each row's product has enough data to be fitted."""
    return _load_prepared_panel(spark, data_dir, settings).clean


def qualify_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only the clean rows of products that qualify for fitting."""
    return _load_prepared_panel(spark, data_dir, settings).qualifying


def panel_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and products remaining after each preparation stage."""
    # Read without enforcing a schema, because the source column count is part of the profile.
    return qualification.profile_stages(
        spark.read.parquet(table_path(data_dir, "price_observations")), settings
    )


def preview_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five rows of the panel before and after preparation."""
    return qualification.preview(observations(spark, data_dir), settings)


def product_support(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sample size, price range, baseline and most frequent category of every product, fitted or not."""
    return qualification.compute_product_support(clean_rows(spark, data_dir), settings)


def approx_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large panel using sketches: approximate products, price points and price spread per category."""
    return catalogue.sketch_categories(clean_rows(spark, data_dir))


def observation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean, dated observation with the promotion state and unit cost as of its timestamp."""
    clean_df = clean_rows(spark, data_dir).select(
        "obs_id", "product", "observed_at", "price", "demand"
    )
    promotions_df, unit_costs_df = (
        read_table(spark, data_dir, name) for name in ("promotions", "unit_costs")
    )
    return context.with_context(clean_df, promotions_df, unit_costs_df)
