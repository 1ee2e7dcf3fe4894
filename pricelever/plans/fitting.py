"""Jobs that fit elasticities and publish them as a release."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, substring_index

from pricelever.functions.dates import truncate_to_quarter
from pricelever.functions.formulas import to_aliased_columns
from pricelever.operators import cards, cleaning, estimation, panels, validation
from pricelever.operators.tallies import compute_partial_stats
from pricelever.plans.inputs import clean_rows, current_estimates, open_release
from pricelever.settings import DEFAULTS, STANDARD_COLUMNS, Columns, Settings
from pricelever.sources import archive, extracts
from pricelever.sources.fingerprints import (
    combine_digests,
    compute_source_digest,
    fill_missing_digests,
)
from pricelever.sources.release import Release, ReleaseStore
from pricelever.sources.tables import read_table, table_path, write_table
from pricelever.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

RELEASE_LOG_SCHEMA = """quarter_start DATE, is_current BOOLEAN, n_files BIGINT, n_rejected BIGINT, n_estimates BIGINT,
    reliable_products BIGINT, median_reliable_elasticity DOUBLE, most_elastic_product STRING, data_sha256 STRING"""
# Parses the delivery quarter from the name of an extract restored as `<file_id>.<quarter>.csv`.
_DELIVERY_EXPR = "split_part(file, '.', -2)"


class RejectedInputError(ValueError):
    """Raised when the number of rejected extracts exceeds the allowed maximum."""


@dataclass(frozen=True)
class FitReport:
    """Input and output counts for a fitting run."""

    rejected_files: int
    overlong_records: int
    loaded_rows: int
    qualifying_rows: int
    fitted_products: int
    reliable_products: int


def _aggregate_extracts(
    source: extracts.Extracts, input_dir: str, settings: Settings, **keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return partial statistics and a manifest (`file`, `sha256`, `status`), both keyed by the SQL expressions `keys`.

    A single scan parses, hashes and aggregates the extracts in `input_dir`. Invalid records are also counted,
    with a null product and their outcome or file status as the category.
    """
    placeholders = {
        "product": "NULL",
        "category": "coalesce(outcome, status)",
        "price": "1D",
        "demand": "1D",
    }
    is_valid_expr = f"outcome = 'accepted' AND {cleaning.IS_CLEAN}"
    masked_exprs = {
        name: f"if({is_valid_expr}, {name}, {placeholder})"
        for name, placeholder in placeholders.items()
    }
    select_cols = to_aliased_columns(
        **keys, listed="nvl2(outcome, NULL, file)", **masked_exprs
    )
    records_df = cleaning.coerce_numeric(source.records).select("sha256", *select_cols)
    stats_df = materialize(
        compute_partial_stats(
            records_df, [*keys, "listed", "sha256", "product", "category"], settings
        )
    )
    manifest_df = stats_df.filter("listed IS NOT NULL").select(
        *keys, "sha256", *to_aliased_columns(file="listed", status="category")
    )
    return stats_df.drop("listed", "sha256"), fill_missing_digests(
        manifest_df, source, input_dir
    )


def fit_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    columns: Columns = STANDARD_COLUMNS,
    dataset: str | None = None,
    nested: bool = False,
    max_rejected_files: int | None = None,
) -> FitReport:
    """Fit the CSV extracts in `input_dir` (plain, compressed or in containers) and publish a release in `output_dir`.

    The new release replaces the previous one only once fully written, so an interrupted run is safe. Its `inputs`
    table lists every file with its digest and status, including empty and invalid files. If their count exceeds
    `max_rejected_files`, for example when a feed renames a column, nothing is published. With `nested`,
    subdirectories of `input_dir` are read as well.
    """
    stats_df, manifest_df = _aggregate_extracts(
        extracts.Extracts.at(spark, input_dir, columns, nested), input_dir, settings
    )
    if max_rejected_files is not None:
        rejected_count, example_file = (
            manifest_df.filter("status != 'ok'")
            .selectExpr("count(*)", "min(file)")
            .first()
        )
        if rejected_count > max_rejected_files:
            raise RejectedInputError(
                f"Unusable extracts: {rejected_count}, such as {example_file}. Allowed: {max_rejected_files}."
            )
    estimates_df = estimation.fit_partial_stats(
        stats_df.filter("product IS NOT NULL"), settings
    )
    provenance = cards.Provenance(
        dataset or input_dir,
        combine_digests(manifest_df).first()[0] or cards.UNKNOWN_DIGEST,
    )
    published_df = (
        ReleaseStore(spark, output_dir)
        .publish(estimates_df, provenance, settings, inputs=manifest_df)
        .estimates()
    )

    outcome_counts = Counter(
        dict(
            stats_df.groupBy(expr("nvl2(product, 'accepted', category)"))
            .sum("n")
            .collect()
        )
    )
    fit_counts = published_df.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", "count_if(reliable)"
    ).first()
    report = FitReport(
        outcome_counts["bad_header"] + outcome_counts["empty"],
        outcome_counts["overlong"],
        outcome_counts["accepted"],
        *fit_counts,
    )
    log.info("Published %s: %s", output_dir, report)
    return report


def fit_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the archived CSV extracts through the batch fitting pipeline and return the stored estimates."""
    extracts_dir = archive.restore_extracts(
        read_table(spark, data_dir, "observation_files"),
        new_work_folder(spark, "extracts"),
    )
    store = ReleaseStore.at(spark, output_dir)
    fit_extracts(
        spark, extracts_dir, store.folder, settings, dataset="observation_files"
    )
    return store.history()[-1].estimates("schema_version")


def _summarize_release(release: Release) -> dict[str, object]:
    """Collect summary metrics from each stored artifact of a release."""
    metric_dfs = [
        release.inputs().agg(
            *to_aliased_columns(
                n_files="count(*)", n_rejected="count_if(status != 'ok')"
            )
        ),
        release.estimates().agg(*to_aliased_columns(n_estimates="count(*)")),
        release.summary().select("reliable_products", "median_reliable_elasticity"),
        cards.parse_cards(release.card()).select(
            *to_aliased_columns(most_elastic_product="get(most_elastic, 0).product"),
            "data_sha256",
        ),
    ]
    return {
        name: value for df in metric_dfs for name, value in df.first().asDict().items()
    }


def publish_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a cumulative release for each delivery quarter, then read each back and summarize it.

    Every file is parsed once, regardless of how many releases include it. A release is identified by its quarter
    and the digest of its files, so a rerun publishes only releases that are missing or have new files. Each
    release's `inputs` table lists the files with their status.
    """
    file_name_expr = (
        f"concat_ws('.', file_id, {truncate_to_quarter('delivered_at')}, 'csv')"
    )
    extracts_dir = archive.restore_extracts(
        read_table(spark, data_dir, "observation_files"),
        new_work_folder(spark, "extracts"),
        file_name_expr,
    )
    stats_df, manifest_df = _aggregate_extracts(
        extracts.Extracts.at(spark, extracts_dir),
        extracts_dir,
        settings,
        delivery=_DELIVERY_EXPR,
    )
    manifest_df = manifest_df.withColumn("file", substring_index("file", "/", -1))
    file_counts = manifest_df.groupBy("delivery", "status").count().collect()
    log.info("Extracts by quarter and status: %s", sorted(map(tuple, file_counts)))
    if not (quarters := sorted({row.delivery for row in file_counts})):
        return spark.createDataFrame([], RELEASE_LOG_SCHEMA)
    release_files_df = manifest_df.withColumn("quarter", explode(lit(quarters))).filter(
        "delivery <= quarter"
    )
    digest_by_quarter = dict(combine_digests(release_files_df, ["quarter"]).collect())
    labels = {
        quarter: f"{quarter}.{digest_by_quarter[quarter][:16]}" for quarter in quarters
    }

    store = ReleaseStore.at(spark, output_dir)
    published_labels = {release.label for release in store.history()}
    for quarter in (
        quarter for quarter in quarters if labels[quarter] not in published_labels
    ):
        delivery_filter = col("delivery") <= quarter
        provenance = cards.Provenance("observation_files", digest_by_quarter[quarter])
        estimates_df = estimation.fit_partial_stats(
            stats_df.filter("product IS NOT NULL").filter(delivery_filter), settings
        )
        store.publish(
            estimates_df,
            provenance,
            settings,
            labels[quarter],
            manifest_df.filter(delivery_filter),
        )

    history, rows = store.history(), []
    releases_by_label = {release.label: release for release in history}
    for quarter, label in labels.items():
        release = releases_by_label[label].check_version().check_agreement()
        metadata = {
            "quarter_start": date.fromisoformat(quarter),
            "is_current": release == history[-1],
        }
        rows.append(metadata | _summarize_release(release))
    return spark.createDataFrame(rows, RELEASE_LOG_SCHEMA)


def _compute_panel_digest(spark: SparkSession, data_dir: str) -> str:
    return compute_source_digest(spark, table_path(data_dir, "price_observations"))


def estimate_elasticities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    columns: Columns = STANDARD_COLUMNS,
) -> DataFrame:
    """Fit and store each product's demand regression, with its confidence interval, baseline and reliability flags.

    If `output_dir` is set, the estimates are published there as the next release, with a summary and model card.
    """
    # Read without enforcing a schema, because the columns may have arbitrary names and types.
    raw_df = cleaning.standardize_columns(
        spark.read.parquet(table_path(data_dir, "price_observations")), columns
    )
    estimates_df = estimation.fit_rows(cleaning.clean(raw_df), settings)
    if not output_dir:
        return Release.draft(spark).save("estimates", estimates_df).estimates()
    provenance = cards.Provenance(
        "price_observations", _compute_panel_digest(spark, data_dir)
    )
    return (
        ReleaseStore(spark, output_dir)
        .publish(estimates_df, provenance, settings)
        .estimates()
    )


def catalogue_summary(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stored summary: counts of fitted, well-fit and reliable products, and elasticity statistics."""
    if release_dir:
        return ReleaseStore(spark, release_dir).current().summary()
    return (
        Release.draft(spark)
        .save_summary(current_estimates(spark, data_dir, None, settings), settings)
        .summary()
    )


def publish_model_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "price_observations",
    problem: str = cards.DEFAULT_PROBLEM,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a release fitted on the panel and return the two rankings from its stored model card."""
    estimates_df = estimation.fit_rows(clean_rows(spark, data_dir), settings)
    provenance = cards.Provenance(
        dataset, _compute_panel_digest(spark, data_dir), problem
    )
    release = ReleaseStore.at(spark, output_dir).publish(
        estimates_df, provenance, settings
    )
    return cards.extract_rankings(release.card()).drop("card_id")


def validate_release(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check a release's stored estimates and summary against the four validation rules."""
    if release_dir:
        release = ReleaseStore(spark, release_dir).newest()
    else:
        release = open_release(spark, data_dir, None, settings)
        release.save_summary(release.estimates(), settings)
    return validation.check_release(
        release.estimates(), release.summary(), clean_rows(spark, data_dir), settings
    )


def loglog_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded log-log fit for every product whose price varies, ignoring minimum data thresholds."""
    return estimation.fit_all_slopes(clean_rows(spark, data_dir))


def estimates_from_impressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the raw impression log into a daily panel, write it to `output_dir`/daily_panel, and fit it."""
    daily_df = panels.build_daily_panel(read_table(spark, data_dir, "impressions"))
    return estimation.estimate(
        write_table(daily_df, output_dir, "daily_panel"), settings
    )


def estimates_from_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate elasticities from order lines, using units sold as demand instead of impressions."""
    order_lines_df, parts_df = (
        read_table(spark, data_dir, name) for name in ("lineitem", "part")
    )
    return panels.fit_order_lines(order_lines_df, parts_df, settings)


def title_variant_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit after merging spelling variants of each title, so that a product's data is not split across them."""
    return panels.fit_merged_titles(clean_rows(spark, data_dir), settings)


def elasticity_by_merchant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate elasticity per product and merchant, and compare it with the product's overall elasticity."""
    return panels.fit_by_merchant(clean_rows(spark, data_dir), settings)
