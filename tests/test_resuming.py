"""Tests that stateful jobs produce the same result regardless of input batching, failures and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from pricelever import Settings
from pricelever.cli import discover_commands
from pricelever.operators import catalogue, estimation, feeds
from pricelever.plans import fitting, maintenance
from pricelever.sources import versioned
from pricelever.sources.release import ReleaseStore
from pricelever.sources.tables import read_output
from pricelever.sources.versioned import VersionedTable, latest_by
from pricelever.streaming import jobs as streams
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.samples import (
    CURVES,
    add_parquet_file,
    day_timestamp,
    make_df,
    make_observations,
    curve_points,
    read_rows,
)

STREAM_INPUTS = {
    "stream_estimates": "price_observations",
    "stream_feed_quality": "price_observations",
    "stream_price_moves": "price_observations",
    "stream_daily_panel": "impressions",
    "stream_score_requests": "whatif_requests",
    "stream_csv_ingest": "observation_files",
}


class Outage(Exception):
    """A simulated failure injected by a test."""


def fail_once(monkeypatch, table_name, after_write, skip=0):
    """Make one upsert into `table_name` fail, before or after its write, once `skip` upserts have run."""
    original_upsert, calls = VersionedTable.upsert, []

    def failing_upsert(table, version, changes):
        calls.extend([version] if table.folder.endswith(table_name) else [])
        if not table.folder.endswith(table_name) or len(calls) != skip + 1:
            return original_upsert(table, version, changes)
        if after_write:
            original_upsert(table, version, changes)
        raise Outage

    monkeypatch.setattr(VersionedTable, "upsert", failing_upsert)


def test_versioned_table_ignores_replayed_versions_and_uncommitted_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_READ", 3)
    table = VersionedTable(
        spark, str(tmp_path), "key STRING, value BIGINT", latest_by(["key"])
    )
    expected = {}
    assert table.read().count() == 0
    (tmp_path / "000000000099.changes").mkdir()
    for version in range(8):
        changes = {None: version, str(version % 5): version}
        table.upsert(version, make_df(spark, changes.items(), table.schema))
        table.upsert(version, make_df(spark, [("repeat", 0)], table.schema))
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert table.versions() == list(range(8))
    assert {row.version for row in table.changes().collect()} == {6, 7}
    with pytest.raises(ValueError, match="older"):
        table.upsert(-1, table.read())


@pytest.mark.parametrize("name, source", STREAM_INPUTS.items())
def test_stream_resumes_from_checkpoint(spark, rough_dir, tmp_path, name, source):
    rows = read_rows(rough_dir, source)
    if name == "stream_price_moves":
        rows.sort(key=lambda row: (row["received_at"], row["obs_id"]))
    if source != "price_observations":
        add_parquet_file(
            tmp_path, "price_observations", read_rows(rough_dir, "price_observations")
        )
    for batch in (rows[: len(rows) // 3], rows[len(rows) // 3 :]):
        result_df = discover_commands()[name](
            spark,
            add_parquet_file(tmp_path, source, batch),
            output_dir=str(tmp_path / "job"),
        )
    assert_matches_statement(result_df, name, rough_dir)


@pytest.mark.parametrize(
    "name, table_name",
    [
        ("stream_estimates", "estimates"),
        ("stream_price_moves", "offers"),
        ("stream_daily_panel", "table"),
    ],
)
def test_batch_retry_after_committed_write_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch, name, table_name
):
    source = STREAM_INPUTS[name]
    job = discover_commands()[name]
    output_dir = str(tmp_path / "job")
    rows = sorted(
        read_rows(small_dir, source),
        key=lambda row: (row.get("received_at", 0), row.get("obs_id", 0)),
    )
    fail_once(monkeypatch, table_name, after_write=True)
    with pytest.raises(StreamingQueryException, match="Outage"):
        job(
            spark, add_parquet_file(tmp_path, source, rows[:500]), output_dir=output_dir
        )
    assert_matches_statement(
        job(
            spark, add_parquet_file(tmp_path, source, rows[500:]), output_dir=output_dir
        ),
        name,
        small_dir,
    )


def test_streaming_estimates_match_batch_with_custom_thresholds(
    spark, rough_dir, tmp_path
):
    settings = Settings(min_rows=20, min_prices=6)
    rows = read_rows(rough_dir, "price_observations")
    for batch_index in range(2):
        data_dir = add_parquet_file(
            tmp_path, "price_observations", rows[batch_index::2]
        )
        result_df = streams.stream_estimates(
            spark, data_dir, str(tmp_path / "job"), str(tmp_path / "release"), settings
        )
    assert_same_rows(
        result_df, fitting.estimate_elasticities(spark, rough_dir, settings=settings)
    )
    assert_same_rows(
        result_df, ReleaseStore(spark, str(tmp_path / "release")).current().estimates()
    )


def test_incremental_refit_resumes_after_failure_and_is_idempotent(
    spark, rough_dir, tmp_path, monkeypatch
):
    rows = [
        row
        for row in read_rows(rough_dir, "price_observations")
        if row["received_at"] < day_timestamp(270)
    ]
    rows.sort(key=lambda row: row["received_at"])
    mid_quarter_index = sum(row["received_at"] < day_timestamp(220) for row in rows)
    data_dir = add_parquet_file(
        tmp_path, "price_observations", rows[:mid_quarter_index]
    )
    output_dir = tmp_path / "job"
    fail_once(monkeypatch, "estimates", after_write=True, skip=2)
    with pytest.raises(Outage):
        maintenance.incremental_refit(spark, data_dir, str(output_dir))
    maintenance.incremental_refit(
        spark,
        add_parquet_file(tmp_path, "price_observations", rows[mid_quarter_index:]),
        str(output_dir),
    )
    paths_before = set(output_dir.rglob("*"))
    assert_matches_statement(
        maintenance.incremental_refit(spark, data_dir, str(output_dir)),
        "incremental_refit",
        data_dir,
    )
    assert set(output_dir.rglob("*")) == paths_before


def test_backfill_skips_completed_snapshots_except_redo_date(
    spark, rough_dir, tmp_path
):
    rows = read_rows(rough_dir, "price_observations")
    output_dir = tmp_path / "job"
    data_dir = add_parquet_file(
        tmp_path,
        "price_observations",
        [row for row in rows if row["received_at"].year == 2024],
    )
    maintenance.backfill_monthly_estimates(spark, data_dir, str(output_dir))
    paths_before = set(output_dir.glob("snapshots/rows/**/*.parquet"))

    add_parquet_file(
        tmp_path,
        "price_observations",
        [row for row in rows if row["received_at"].year > 2024],
    )
    result_df = maintenance.backfill_monthly_estimates(
        spark, data_dir, str(output_dir), redo=date(2024, 9, 1)
    )
    paths_after = set(output_dir.glob("snapshots/rows/**/*.parquet"))
    existing_partitions, written_partitions = (
        {path.parents[1].name for path in paths}
        for paths in (paths_before, paths_after - paths_before)
    )
    assert paths_before <= paths_after and existing_partitions & written_partitions == {
        "snapshot_date=2024-09-01"
    }
    assert_matches_statement(result_df, "backfill_monthly_estimates", rough_dir)


def test_price_plan_upsert_handles_overlapping_and_failed_loads(
    spark, rough_dir, tmp_path, monkeypatch
):
    plan_lines = read_rows(rough_dir, "price_plans")
    output_dir = str(tmp_path / "job")
    batches = [plan_lines[:150], plan_lines[100:250], plan_lines[200:]]
    batch_dirs = [
        add_parquet_file(tmp_path / str(i), "price_plans", batch)
        for i, batch in enumerate(batches)
    ]
    fail_once(monkeypatch, "current", after_write=False, skip=1)
    maintenance.current_price_plans(spark, batch_dirs[0], output_dir)
    with pytest.raises(Outage):
        maintenance.current_price_plans(spark, batch_dirs[1], output_dir)
    for data_dir in (batch_dirs[2], rough_dir):
        assert_matches_statement(
            maintenance.current_price_plans(spark, data_dir, output_dir),
            "current_price_plans",
            rough_dir,
        )


def test_fixes_are_idempotent_and_refit_updates_release(spark, rough_dir, tmp_path):
    for _ in range(2):
        corrected_df = maintenance.apply_observation_fixes(
            spark, rough_dir, str(tmp_path / "corrected")
        )
    assert_matches_statement(corrected_df, "apply_observation_fixes", rough_dir)
    assert read_output(spark, str(tmp_path / "corrected"), "invalid_fixes").count() > 0

    store = ReleaseStore(spark, str(tmp_path / "release"))
    fitting.estimate_elasticities(spark, rough_dir, store.folder)
    assert maintenance.refit_after_fixes(spark, rough_dir, store.folder).count() > 0
    assert maintenance.refit_after_fixes(spark, rough_dir, store.folder).count() == 0
    assert_same_rows(store.current().estimates(), estimation.estimate(corrected_df))
    assert_same_rows(
        store.current().summary(),
        catalogue.summarize(estimation.estimate(corrected_df)),
    )


def test_incremental_refit_includes_late_rows_for_processed_minute_or_quarter(
    spark, tmp_path
):
    rows = make_observations(curve_points({"scattered": CURVES["scattered"]}) * 2)
    for batch, received_day in (
        (rows[:5], 10),
        (rows[5:13], 100),
        (rows[13:18], 100),
        (rows[18:], 10),
    ):
        data_dir = add_parquet_file(
            tmp_path,
            "price_observations",
            [{**row, "received_at": day_timestamp(received_day)} for row in batch],
        )
        result_df = maintenance.incremental_refit(
            spark, data_dir, str(tmp_path / "job"), str(tmp_path / "release")
        )
    assert_matches_statement(result_df, "incremental_refit", data_dir)
    assert (
        ReleaseStore(spark, str(tmp_path / "release")).current().estimates().first().n
        == 24
    )


@pytest.mark.usefixtures("both_paths")
@pytest.mark.parametrize(
    "copies, settings", [(1, Settings()), (1, Settings(min_prices=4)), (8, Settings())]
)
def test_each_batch_writes_cumulative_estimates_for_affected_products_only(
    spark, tmp_path, copies, settings
):
    def make_batch_rows(received_day, product, category, prices):
        points = [
            (product, price, 90 / price + i % 5) for i, price in enumerate(prices)
        ]
        return [
            {**row, "category": category, "received_at": day_timestamp(received_day)}
            for row in make_observations(points)
        ] * copies

    q1_rows = (
        make_batch_rows(10, "a", None, [1, 2, 3, 4] * 3)
        + make_batch_rows(10, "", "x", [1, 2])
        + make_batch_rows(10, None, "x", [1, 2])
    )
    q2_rows = make_batch_rows(100, "", None, [1, 2, 3] * 4) + make_batch_rows(
        100, "a", "x", [-1]
    )
    q3_rows = make_batch_rows(200, "a", "y", [5]) + make_batch_rows(
        200, "7", "", [1, 2, 3, 4] * 3
    )
    late_rows = make_batch_rows(20, "a", None, [6]) + make_batch_rows(
        20, "", "z", [4, 5, 6]
    )
    q4_rows = make_batch_rows(300, "", "x", [7, 7])
    for new_rows in (q1_rows + q2_rows + q3_rows, late_rows + q4_rows):
        data_dir = add_parquet_file(tmp_path, "price_observations", new_rows)
        maintenance.incremental_refit(
            spark, data_dir, str(tmp_path / "job"), settings=settings
        )

    # Pair each batch's rows with a map from affected product to the start month of its `last_batch`.
    batches = [
        (q1_rows, {"a": 1, "": 1}),
        (q2_rows, {"": 4}),
        (q3_rows, {"a": 7, "7": 7}),
        (late_rows, {"a": 7, "": 4}),
    ]
    stored_df = spark.read.parquet(
        *map(str, (tmp_path / "job" / "estimates").iterdir())
    )
    cumulative_rows = []
    for version, (rows, month_by_product) in enumerate(
        [*batches, (q4_rows, {"": 10})], 1
    ):
        cumulative_rows += rows
        estimates_df = estimation.estimate(
            make_df(spark, cumulative_rows, "price_observations"), settings
        )
        expected = [
            (*row, date(2024, month_by_product[row.product], 1))
            for row in estimates_df.collect()
            if row.product in month_by_product
        ]
        assert_same_rows(
            stored_df.filter(f"version = {version}").select(
                *estimates_df.columns, "last_batch"
            ),
            expected,
        )


def test_subsequent_runs_handle_superseded_fixes_and_new_rows(spark, tmp_path):
    rows = make_observations(curve_points(CURVES))
    data_dir = add_parquet_file(tmp_path, "price_observations", rows[:36])
    panel_dir = str(tmp_path / "panel")
    release_dir = str(tmp_path / "release")
    fitting.estimate_elasticities(spark, data_dir, release_dir)
    initial_fixes = [
        (1, 0, "upsert", "inelastic", None, "1", "64", day_timestamp(1)),
        (2, 1, "delete", *[None] * 4, day_timestamp(1)),
    ]
    superseding_fixes = [
        (3, 0, "upsert", "scattered", None, "1", "64", day_timestamp(2))
    ]
    superseding_fixes.append(
        (4, 1, "upsert", "elastic", None, "1", "9", day_timestamp(2))
    )
    for fixes, new_rows in ((initial_fixes, []), (superseding_fixes, rows[36:])):
        add_parquet_file(tmp_path, "observation_fixes", fixes)
        add_parquet_file(tmp_path, "price_observations", new_rows)
        corrected_df = maintenance.apply_observation_fixes(spark, data_dir, panel_dir)
        maintenance.refit_after_fixes(spark, data_dir, release_dir)
        assert_matches_statement(corrected_df, "apply_observation_fixes", data_dir)
        assert_same_rows(
            ReleaseStore(spark, release_dir).current().estimates(),
            estimation.estimate(corrected_df),
        )
    assert corrected_df.filter("merchant = 'shop'").count() == len(rows)


def test_price_moves_backlog_retries_only_failed_range(
    spark, rough_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        streams,
        "ROWS_PER_COMMIT",
        len(read_rows(rough_dir, "price_observations")) // 3 + 1,
    )
    original_price_moves = feeds.price_moves
    attempts = []
    monkeypatch.setattr(
        feeds, "price_moves", lambda df: attempts.append(df) or original_price_moves(df)
    )
    fail_once(monkeypatch, "offers", after_write=False, skip=1)
    with pytest.raises(StreamingQueryException, match="Outage"):
        streams.stream_price_moves(spark, rough_dir, str(tmp_path))
    resumed_df = streams.stream_price_moves(spark, rough_dir, str(tmp_path))
    assert_matches_statement(resumed_df, "stream_price_moves", rough_dir)
    assert len(attempts) == 3 + 1
