"""Jobs that keep stored tables up to date."""

import itertools
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelever.functions.dates import start_of_day_literal, truncate_to_quarter
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators import fixes, history
from pricelever.operators.cards import Provenance
from pricelever.operators.cleaning import clean
from pricelever.operators.estimation import (
    ESTIMATE_FIELDS,
    ESTIMATE_SCHEMA,
    PRICE_RANGE_FIELDS,
    fit_rows,
)
from pricelever.operators.skew import with_key_hash
from pricelever.operators.tallies import compute_partial_stats_by_product
from pricelever.plans.inputs import observations, open_release
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources.release import ReleaseStore
from pricelever.sources.running import CurrentPlans, QuarterlyEstimates
from pricelever.sources.snapshots import SnapshotStore
from pricelever.sources.tables import read_output, read_table, write_table
from pricelever.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

SNAPSHOTS_PER_COMMIT = 36


def incremental_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the panel incrementally by arrival quarter, refitting only products with new rows.

    Subsequent runs compare row counts and fully read only the quarters with new rows. `last_batch` is the latest
    quarter in which a product received a clean row. If `publish_dir` is set, the result is also published there.
    """
    table = QuarterlyEstimates(
        spark, output_dir or new_work_folder(spark, "quarterly-estimates"), settings
    )
    raw_df = add_derived_columns(
        observations(spark, data_dir), quarter=truncate_to_quarter("received_at")
    )
    counts_df = materialize(
        with_key_hash(raw_df, ["product"])
        .groupBy("quarter", "key_hash")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    if pending_quarters := table.pending(
        dict(counts_df.groupBy("quarter").sum("n").collect())
    ):
        pending_df = raw_df.filter(
            f"received_at >= {start_of_day_literal(min(pending_quarters))}"
        ).filter(raw_df.quarter.isin(*pending_quarters))
        pending_counts_df = counts_df.filter(counts_df.quarter.isin(*pending_quarters))
        table.take_in(
            compute_partial_stats_by_product(
                clean(pending_df),
                ["quarter", "product", "category"],
                pending_counts_df,
                settings,
            ),
            pending_quarters,
        )
    if publish_dir:
        ReleaseStore(spark, publish_dir).publish(
            table.read(), Provenance("price_observations"), settings
        )
    return table.read().drop(*PRICE_RANGE_FIELDS)


def backfill_monthly_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill point-in-time snapshots of the estimates as of the first day of each month.

    Each snapshot is a partition of `output_dir`/snapshots. Finalized ones are skipped, except the one dated `redo`.
    """
    store = SnapshotStore(
        spark,
        f"{output_dir or new_work_folder(spark, 'backfill')}/snapshots",
        ESTIMATE_SCHEMA,
    )
    raw_df = observations(spark, data_dir)
    finalized_dates = store.final_dates() - {redo}
    snapshot_dates = {
        day for (day,) in raw_df.selectExpr(history.FIRST_SNAPSHOT).distinct().collect()
    }
    if pending_dates := sorted(snapshot_dates - finalized_dates):
        arrival_stats_df = materialize(
            history.compute_arrival_stats(clean(raw_df), settings)
        )
        for batch_dates in itertools.batched(pending_dates, SNAPSHOTS_PER_COMMIT):
            store.commit(
                history.build_snapshots(arrival_stats_df, batch_dates, settings),
                batch_dates,
            )
    return store.read().select("snapshot_date", "product", *ESTIMATE_FIELDS)


def apply_observation_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections feed into a stored copy of the raw panel.

    The latest fixes across all feeds so far are stored in `output_dir`/fixes. Each run applies them to the current
    source table and writes a new version of `output_dir`/panel. Invalid fixes go to `output_dir`/invalid_fixes.
    """
    target_dir = output_dir or new_work_folder(spark, "corrected")
    feed_df = read_table(spark, data_dir, "observation_fixes")
    invalid_count = write_table(
        fixes.get_invalid_fixes(feed_df), target_dir, "invalid_fixes"
    ).count()
    log.info("Ignored %d invalid fixes", invalid_count)

    existing_fixes_df = read_output(spark, target_dir, "fixes", feed_df.schema.toDDL())
    latest_fixes_df = write_table(
        fixes.get_latest_fixes(feed_df.union(existing_fixes_df)), target_dir, "fixes"
    )
    corrected_df = fixes.apply_fixes(observations(spark, data_dir), latest_fixes_df)
    return write_table(corrected_df, target_dir, "panel").drop("received_at")


def refit_after_fixes(
    spark: SparkSession,
    data_dir: str,
    release_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a release consistent with the corrected panel, and report the estimates that changed.

    Finding the rows affected by fixes would take a full scan of the panel, just as fitting does. All products are
    therefore refitted and compared, which also detects changes caused by superseded fixes and new rows.
    """
    stored_df = open_release(spark, data_dir, release_dir, settings).estimates(
        *PRICE_RANGE_FIELDS
    )
    latest_fixes_df = materialize(
        fixes.get_latest_fixes(read_table(spark, data_dir, "observation_fixes"))
    )
    corrected_df = clean(
        fixes.apply_fixes(observations(spark, data_dir), latest_fixes_df)
    )
    changes_df = fixes.diff_estimates(stored_df, fit_rows(corrected_df, settings))
    merged_df = fixes.apply_estimate_changes(stored_df, changes_df)
    ReleaseStore.at(spark, release_dir).publish(
        merged_df, Provenance("price_observations after fixes"), settings, "fixes"
    )
    return fixes.describe_changes(changes_df)


def current_price_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of price plan lines into the current plans table in `output_dir`, and return the updated table."""
    table = CurrentPlans(spark, output_dir or new_work_folder(spark, "current-plans"))
    table.load(read_table(spark, data_dir, "price_plans"))
    return table.read()
