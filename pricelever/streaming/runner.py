"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelever.sources import files
from pricelever.sources.versioned import VersionedTable, latest_by

# Approximate input size per micro-batch. Splitting up a backlog means a failure reprocesses only one batch.
BATCH_BYTES = 256 * 2**30

# Late data is always accepted, so state never expires. RocksDB keeps it on disk rather than on the heap,
# and changelog checkpointing saves only each batch's state changes.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for options that the session has not set."""
    # Cap file listing parallelism; otherwise Spark launches one task per file in the batch.
    listing_options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    missing_options = {
        option: value
        for option, value in (_STATE_STORE_OPTIONS | listing_options).items()
        if not spark.conf.get(option, None)
    }
    for option, value in missing_options.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option in missing_options:
            spark.conf.unset(option)


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` with each available micro-batch and its ID, resuming from the checkpoint in `folder`."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _apply_stream_defaults(stream_df.sparkSession):
        writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()


def _replay_batch(batch_df: DataFrame) -> None:
    """Replay an already written batch to the noop sink, because Spark must still rebuild its state after a failure."""
    batch_df.write.format("noop").mode("append").save()


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation into a versioned table, and return its current rows."""
    table = VersionedTable(
        aggregate_df.sparkSession,
        f"{folder}/table",
        aggregate_df.schema.toDDL(),
        latest_by(keys),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            _replay_batch(batch_df)
        else:
            table.upsert(batch_id, batch_df)

    process_available_batches(aggregate_df, folder, upsert_batch, mode="update")
    return table.read()


def append_batch(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch to its own subfolder idempotently, skipping the write if an earlier attempt completed."""
    if batch_id in files.list_complete_attempts(batch_df.sparkSession, folder):
        _replay_batch(batch_df)
    else:
        batch_df.write.parquet(f"{folder}/{files.new_attempt_name(batch_id)}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all complete batches written by `append_batch`, or return an empty DataFrame if there are none."""
    paths = [
        files.literal(f"{folder}/{name}")
        for name in files.list_complete_attempts(spark, folder).values()
    ]
    return spark.read.schema(schema).parquet(*paths)
