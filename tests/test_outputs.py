"""Tests that rewriting a table preserves existing files and readers see only the latest complete write."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from pricelever.sources.snapshots import SnapshotStore
from pricelever.sources.tables import read_output, write_table
from pricelever.sources.versioned import VersionedTable, keep_all
from pricelever.streaming.runner import append_batch, read_batches

SCHEMA = "id BIGINT"


def ids(df):
    return sorted(row.id for row in df.collect())


def create_stray_file(path):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("Made up for the test: a file that no job wrote.")
    return path


def test_rewrite_preserves_previous_versions_and_unrelated_files(spark, tmp_path):
    unrelated_file = create_stray_file(tmp_path / "report" / "notes.txt")
    first = write_table(spark.range(2), str(tmp_path), "report")
    second = write_table(spark.range(5, 7), str(tmp_path), "report")
    assert ids(first) == [0, 1] and unrelated_file.exists()
    assert ids(second) == ids(read_output(spark, str(tmp_path), "report")) == [5, 6]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "report")
    with pytest.raises(Exception, match="outage"):
        write_table(
            spark.range(1).filter(raise_error("outage").isNull()),
            str(tmp_path),
            "report",
        )
    assert ids(read_output(spark, str(tmp_path), "report")) == [0, 1]


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert read_output(spark, str(tmp_path), "report", SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError, match="report"):
        read_output(spark, str(tmp_path), "report")


def test_batch_appends_are_idempotent_and_partial_writes_are_ignored(spark, tmp_path):
    orphan_file = create_stray_file(
        tmp_path / "000000000000.stopped" / "part-0.parquet"
    )
    assert read_batches(spark, str(tmp_path), SCHEMA).isEmpty()
    for batch_id in (0, 0, 1):
        append_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    assert (
        ids(read_batches(spark, str(tmp_path), SCHEMA)) == [0, 1]
        and orphan_file.exists()
    )


def test_upsert_leaves_partial_write_untouched(spark, tmp_path):
    orphan_file = create_stray_file(
        tmp_path / "000000000000.changes" / "part-0.parquet"
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keep_all)
    table.upsert(0, spark.range(2))
    assert ids(table.read()) == [0, 1] and orphan_file.exists()


def test_recommitted_snapshot_can_be_empty_and_future_snapshot_is_not_final(
    spark, tmp_path
):
    past, future = date(2024, 1, 1), date(9999, 1, 1)
    store = SnapshotStore(spark, str(tmp_path / "snapshots"), SCHEMA)
    assert store.read().isEmpty()
    df = spark.createDataFrame(
        [(1, past), (2, future)], f"{SCHEMA}, snapshot_date DATE"
    )
    store.commit(df, [past, future])
    before = store.read()
    store.commit(df.limit(0), [past])
    assert store.read().collect() == [(future, 2)] and ids(before) == [1, 2]
    assert store.final_dates() == {past}


def test_uncommitted_snapshot_files_are_not_opened(spark, tmp_path):
    day = date(2024, 1, 1)
    store = SnapshotStore(spark, str(tmp_path), SCHEMA)
    store.commit(spark.range(2).withColumn("snapshot_date", lit(day)), [day])
    create_stray_file(
        tmp_path
        / "rows"
        / f"snapshot_date={day}"
        / "edition=stopped"
        / "part-0.parquet"
    )
    assert ids(store.read()) == [0, 1]
