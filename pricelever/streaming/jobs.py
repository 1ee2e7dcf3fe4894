"""Streaming job definitions."""

import itertools
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelever.functions.dates import truncate_to_day, start_of_day_literal
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators import feeds, panels, scenarios
from pricelever.operators.cards import Provenance
from pricelever.operators.cleaning import clean
from pricelever.operators.estimation import PRICE_RANGE_FIELDS
from pricelever.operators.tallies import compute_partial_stats
from pricelever.plans.inputs import load_estimates
from pricelever.settings import DEFAULTS, STANDARD_COLUMNS, Columns, Settings
from pricelever.sources import archive, extracts, files
from pricelever.sources.release import ReleaseStore
from pricelever.sources.running import IncrementalEstimates
from pricelever.sources.tables import SCHEMAS, read_table, stream_table
from pricelever.sources.versioned import VersionedTable
from pricelever.streaming.runner import (
    BATCH_BYTES,
    append_batch,
    process_available_batches,
    upsert_aggregate,
    read_batches,
)
from pricelever.workspace import materialize, new_work_folder

# Approximate rows per commit when a backlog of observations is split into ranges of whole arrival dates.
ROWS_PER_COMMIT = 2_000_000_000
_COMMITS_PER_BATCH = 1_000_000

_RESPONSE_SCHEMA = """request_id BIGINT, product STRING, price_change_pct DOUBLE, status STRING, reliable BOOLEAN,
    elasticity DOUBLE, classification STRING, new_price DOUBLE, demand_change_pct DOUBLE, revenue_change_pct DOUBLE"""
_PANEL_SCHEMA = (
    "file STRING, product STRING, category STRING, price DOUBLE, demand DOUBLE"
)
_PRICE_CHANGE_SCHEMA = """obs_id BIGINT, product STRING, merchant STRING, old_price DOUBLE, new_price DOUBLE,
    old_demand DOUBLE, new_demand DOUBLE, price_change_pct DOUBLE, demand_change_pct DOUBLE"""


def ingest_extracts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    columns: Columns = STANDARD_COLUMNS,
) -> DataFrame:
    """Append cleaned records from new CSV files in `landing_dir` to `output_dir`/panel, and return that table.

    Invalid files and oversized records are reported in `output_dir`/rejected and never fail the stream. Each file is
    read only once, when first discovered, so move files into the landing folder only after they are fully written.
    """
    empty_files_df = extracts.list_zero_byte_extracts(spark, landing_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(extracts.parse_extract_batch(batch_df, columns))
        append_batch(
            clean(extracts.get_accepted_records(records_df)),
            f"{output_dir}/panel",
            batch_id,
        )
        unreported_df = empty_files_df.join(
            read_batches(spark, f"{output_dir}/rejected", "file STRING"),
            "file",
            "left_anti",
        )
        append_batch(
            extracts.get_rejections(records_df.unionByName(unreported_df)),
            f"{output_dir}/rejected",
            batch_id,
        )

    stream_df = extracts.read_extract_stream(spark, landing_dir, BATCH_BYTES)
    process_available_batches(stream_df, output_dir, ingest_batch)
    return read_batches(spark, f"{output_dir}/panel", _PANEL_SCHEMA)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived CSV extracts through a landing folder into the panel table."""
    folder = output_dir or new_work_folder(spark, "ingest")
    landing_dir = archive.restore_extracts(
        read_table(spark, data_dir, "observation_files"), f"{folder}/landing"
    )
    panel_df = ingest_extracts(spark, landing_dir, folder)
    return panel_df.select(
        *to_aliased_columns(file_id=archive.RESTORED_FILE_ID), *extracts.PANEL_COLUMNS
    )


def stream_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each product's estimate from the observation stream.

    If `publish_dir` is set, also publish the result as a release for scoring.
    """
    folder = output_dir or new_work_folder(spark, "running-estimates")

    def update_estimates(batch_df: DataFrame, batch_id: int) -> None:
        partial_stats_df = compute_partial_stats(
            batch_df, ["product", "category"], settings
        )
        IncrementalEstimates(batch_df.sparkSession, folder, settings).take_in(
            partial_stats_df, batch_id
        )

    stream_df = stream_table(spark, data_dir, "price_observations", BATCH_BYTES).select(
        *extracts.PANEL_COLUMNS
    )
    process_available_batches(clean(stream_df), folder, update_estimates)
    estimates_df = IncrementalEstimates(spark, folder, settings).read()
    if publish_dir:
        ReleaseStore(spark, publish_dir).publish(
            estimates_df, Provenance("price_observations"), settings
        )
    return estimates_df.drop(*PRICE_RANGE_FIELDS)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score a stream of what-if requests against the stored estimates, deduplicating retries by `request_id`."""
    folder = output_dir or new_work_folder(spark, "answers")
    estimates_df = load_estimates(spark, data_dir, release_dir, settings)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            scenarios.score_requests(batch_df, estimates_df, settings),
            f"{folder}/table",
            batch_id,
        )

    requests_df = stream_table(
        spark, data_dir, "whatif_requests", BATCH_BYTES
    ).dropDuplicates(["request_id"])
    process_available_batches(requests_df, folder, score_batch)
    return read_batches(spark, f"{folder}/table", _RESPONSE_SCHEMA)


def stream_daily_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate a stream of impressions into daily observations of price and demand."""
    counts_df = panels.build_daily_panel(
        stream_table(spark, data_dir, "impressions", BATCH_BYTES)
    )
    return upsert_aggregate(
        counts_df,
        panels.DAILY_KEYS,
        output_dir or new_work_folder(spark, "daily-panel"),
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily data quality metrics for each merchant's feed: invalid, undated and late-arriving rows."""
    counts_df = feeds.compute_daily_quality(
        stream_table(spark, data_dir, "price_observations", BATCH_BYTES)
    )
    return upsert_aggregate(
        counts_df,
        feeds.QUALITY_KEYS,
        output_dir or new_work_folder(spark, "feed-quality"),
    )


def _build_arrival_range_filters(rows_by_day: dict[date, int]) -> list[str]:
    """Build SQL predicates that split `received_at` into consecutive ranges of about `ROWS_PER_COMMIT` rows."""
    days = sorted(rows_by_day)
    row_offsets = dict(
        zip(
            days,
            itertools.accumulate(map(rows_by_day.get, days), initial=0),
            strict=False,
        )
    )
    day_groups = [
        list(group)
        for _, group in itertools.groupby(
            days, lambda day: row_offsets[day] // ROWS_PER_COMMIT
        )
    ]
    template = "received_at >= {} AND received_at < {} + INTERVAL 1 DAY"
    return [
        template.format(start_of_day_literal(group[0]), start_of_day_literal(group[-1]))
        for group in day_groups
    ]


def _commit_price_changes(
    observations_df: DataFrame, folder: str, version: int
) -> None:
    """Append the detected price changes, then upsert each offer's latest observation, which commits `version`."""
    state_table = VersionedTable(
        observations_df.sparkSession,
        f"{folder}/offers",
        observations_df.schema.toDDL(),
        feeds.freshest,
    )
    if version in state_table.versions():
        return
    incoming_df = materialize(
        add_derived_columns(observations_df, version=f"{version}L")
    )
    latest_df = materialize(feeds.freshest(incoming_df).drop("version"))
    previous_df = state_table.changes().join(
        latest_df, list(feeds.OFFER_KEYS), "left_semi"
    )
    price_changes_df = feeds.price_moves(incoming_df.unionByName(previous_df)).drop(
        "old_received_at"
    )
    append_batch(
        price_changes_df.filter(f"version = {version}").drop("version"),
        f"{folder}/table",
        version,
    )
    state_table.upsert(version, latest_df)


def stream_price_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record every price change per merchant and product, along with the corresponding change in demand.

    State holds only the latest observation of each offer. Arrival order comes from the rows rather than the files,
    so each run reads all new files together and commits them in `received_at` ranges. Only one range is reprocessed
    after a failure.
    """
    folder = output_dir or new_work_folder(spark, "price-moves")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(batch_df.groupBy("file", "day").count())
        paths = [
            files.literal(files.url_to_path(row.file))
            for row in counts_df.select("file").distinct().collect()
        ]
        raw_df = batch_df.sparkSession.read.schema(
            SCHEMAS["price_observations"]
        ).parquet(*paths)
        range_filters = _build_arrival_range_filters(
            dict(counts_df.groupBy("day").sum("count").collect())
        )
        for version, range_filter in enumerate(
            range_filters, batch_id * _COMMITS_PER_BATCH
        ):
            _commit_price_changes(
                feeds.select_offer_observations(raw_df.filter(range_filter)),
                folder,
                version,
            )

    stream_df = stream_table(spark, data_dir, "price_observations")
    process_available_batches(
        stream_df.select(
            *to_aliased_columns(
                file="_metadata.file_path", day=truncate_to_day("received_at")
            )
        ),
        folder,
        process_batch,
    )
    return read_batches(spark, f"{folder}/table", _PRICE_CHANGE_SCHEMA)
