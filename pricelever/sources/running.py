"""Persisted tables that are updated incrementally by both scheduled and streaming jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, greatest, lit

from pricelever.functions.formulas import add_derived_columns
from pricelever.operators.estimation import (
    ESTIMATE_FIELDS,
    ESTIMATE_SCHEMA,
    PRICE_RANGE_FIELDS,
    fit_partial_stats,
)
from pricelever.operators.price_plans import fold_revisions
from pricelever.operators.tallies import (
    colocate_by_product,
    get_grouping_columns,
    merge,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources import files
from pricelever.sources.versioned import VersionedTable, keep_all, latest_by
from pricelever.workspace import materialize, materialize_partitioned

_FIT_COLUMNS = ("product", *ESTIMATE_FIELDS, *PRICE_RANGE_FIELDS)
_FIT_SCHEMA = ", ".join([ESTIMATE_SCHEMA, *map(" ".join, PRICE_RANGE_FIELDS.items())])


class IncrementalEstimates:
    """Cumulative estimates over a stream, refreshed without rereading earlier rows.

    Each batch first upserts the estimates of the affected products and then writes its partial statistics, which
    commits the batch. A failure between the two steps is safe because the batch is replayed. Do not change the
    settings used for a directory.
    """

    def __init__(
        self, spark: SparkSession, directory: str, settings: Settings = DEFAULTS
    ) -> None:
        self._estimates = VersionedTable(
            spark, f"{directory}/estimates", _FIT_SCHEMA, latest_by(["product"])
        )
        self._spark = spark
        self._tallies_dir = f"{directory}/tallies"
        self._settings = settings

    def take_in(self, stats_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch's partial statistics by product and category. Replaying a committed batch is a no-op."""
        merge_stats = partial(merge, keys=get_grouping_columns(stats_df))
        stats_table = VersionedTable(
            self._spark, self._tallies_dir, stats_df.schema.toDDL(), merge_stats
        )
        if batch_id in stats_table.versions():
            return
        incoming_df = materialize(stats_df)
        existing_df = stats_table.changes().join(
            incoming_df.select("product"), "product", "left_semi"
        )
        combined_df = colocate_by_product(
            existing_df.unionByName(
                add_derived_columns(incoming_df, version=f"{batch_id}L")
            )
        )
        self._estimates.upsert(
            batch_id,
            fit_partial_stats(combined_df, self._settings).select(*_FIT_COLUMNS),
        )
        stats_table.upsert(batch_id, incoming_df)

    def read(self) -> DataFrame:
        """Read the current estimates, with their price range."""
        return self._estimates.read()


class QuarterlyEstimates:
    """Estimates over a growing table that is ingested by quarter of arrival.

    Each quarter is committed with its row count. If it gains rows, however late, its partial statistics are
    recomputed and replace the old ones, so no row is lost or double-counted.
    """

    def __init__(
        self, spark: SparkSession, directory: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = f"{_FIT_SCHEMA}, last_batch DATE"
        self._estimates = VersionedTable(
            spark, f"{directory}/estimates", schema, latest_by(["product"])
        )
        self._spark = spark
        self._folder = directory
        self._settings = settings

    def pending(self, row_counts: dict[date, int]) -> dict[date, int]:
        """Return the quarters not yet committed with the given row counts, oldest first."""
        committed = files.list_complete_subfolders(
            self._spark, f"{self._folder}/finished"
        )
        return {
            quarter: n_rows
            for quarter, n_rows in sorted(row_counts.items())
            if f"{quarter}.{n_rows}" not in committed
        }

    def take_in(self, stats_df: DataFrame, pending_quarters: dict[date, int]) -> None:
        """Ingest `pending_quarters`, oldest first, from statistics of all their rows by quarter, product and category.

        A backlog is fitted in one job, with each product kept in one partition, and then committed quarter by quarter.
        """
        keys = get_grouping_columns(stats_df)
        stats_table = VersionedTable(
            self._spark,
            f"{self._folder}/quarters",
            stats_df.schema.toDDL(),
            latest_by(keys),
        )
        last_version = max(self._estimates.versions(), default=0)
        quarters = lit(list(pending_quarters))
        version = last_version + array_position(quarters, col("quarter"))
        incoming_df = materialize_partitioned(
            colocate_by_product(stats_df).withColumn("version", version)
        )
        existing_df = stats_table.changes().join(
            incoming_df.select("product"), "product", "left_semi"
        )
        # Put product first so that all three windows share one sort.
        partition_keys = ", ".join(dict.fromkeys(["product", *keys]))
        history_df = add_derived_columns(
            colocate_by_product(existing_df).unionByName(incoming_df),
            replaced_in=f"lead(version) OVER (PARTITION BY {partition_keys} ORDER BY version)",
            touched_in=f"collect_set(if(version > {last_version}, version, NULL)) OVER (PARTITION BY product)",
            last_stored=f"max(if(version <= {last_version}, quarter, NULL)) OVER (PARTITION BY product)",
        )
        is_valid_at_batch = (
            "version <= batch AND (replaced_in IS NULL OR batch < replaced_in)"
        )
        snapshots_df = add_derived_columns(
            history_df, batch="explode(touched_in)"
        ).filter(is_valid_at_batch)
        batch_quarter = element_at(quarters, (col("batch") - last_version).cast("int"))
        dated_snapshots_df = snapshots_df.withColumn(
            "last_batch", greatest(batch_quarter, "last_stored")
        )
        estimates_df = fit_partial_stats(
            dated_snapshots_df, self._settings, ["product", "batch", "last_batch"]
        )
        updates_df = materialize(
            estimates_df.select(*_FIT_COLUMNS, "last_batch", "batch")
        )
        for batch_id, (quarter, n_rows) in enumerate(
            pending_quarters.items(), last_version + 1
        ):
            self._estimates.upsert(
                batch_id, updates_df.filter(f"batch = {batch_id}").drop("batch")
            )
            stats_table.upsert(
                batch_id, incoming_df.filter(f"version = {batch_id}").drop("version")
            )
            files.mark_complete(
                self._spark, f"{self._folder}/finished/{quarter}.{n_rows}"
            )

    def read(self) -> DataFrame:
        """Read the current estimates, with their price range and `last_batch`, the latest quarter to contribute rows."""
        return self._estimates.read()


class CurrentPlans:
    """The latest plan line for each plan and product, regardless of how lines are split across loads.

    All line IDs are retained so that reloaded lines are deduplicated.
    """

    _SCHEMA = """plan_id BIGINT, product STRING, line_id BIGINT, price_change_pct DOUBLE,
        submitted_at TIMESTAMP_NTZ, n_versions BIGINT"""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._lines = VersionedTable(
            spark, f"{directory}/lines", f"{self._SCHEMA}, load BIGINT", keep_all
        )
        self._current = VersionedTable(
            spark, f"{directory}/current", self._SCHEMA, fold_revisions
        )

    def load(self, lines_df: DataFrame) -> None:
        """Upsert a load of plan lines, along with any load that an earlier run left partially applied."""
        load_id = max(self._lines.versions(), default=0) + 1
        deduplicated_df = lines_df.filter("product IS NOT NULL").distinct()
        new_lines_df = deduplicated_df.join(self._lines.read(), "line_id", "left_anti")
        self._lines.upsert(
            load_id,
            add_derived_columns(new_lines_df, n_versions="1L", load=f"{load_id}L"),
        )
        pending_df = self._lines.read().filter(
            f"load > {max(self._current.versions(), default=0)}"
        )
        self._current.upsert(load_id, fold_revisions(pending_df))

    def read(self) -> DataFrame:
        """Read the current plan lines, with their version counts."""
        return self._current.read()
