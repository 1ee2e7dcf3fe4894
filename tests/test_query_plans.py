"""Tests for physical plan and work directory properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pricelever import workspace
from pricelever.operators import (
    blocks,
    estimation,
    listings,
    scenarios,
    skew,
    substitutes,
)
from pricelever.plans import (
    diagnostics,
    inputs,
    maintenance,
    modelling,
    preparation,
    scoring,
)
from pricelever.sources.tables import read_table
from pricelever.streaming import jobs as streams
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.samples import (
    CURVES,
    add_parquet_file,
    day_timestamp,
    make_observations,
    curve_points,
)

# Enough equally sized products that none is a hot key.
UNSKEWED_CURVES = {f"product {i}": CURVES["elastic"] for i in range(16)}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def shuffled_columns(spark, with_options, monkeypatch, capsys):
    """Return a function that runs a job and lists each shuffle's columns, including shuffles before checkpoints."""
    with_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    return lambda job, data_dir: re.findall(
        r"\) Exchange\nInput (.*)", get_query_plan(job(spark, data_dir), capsys)
    )


def test_fitting_and_scoring_use_one_pruned_scan_and_stay_in_jvm(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        scenarios.build_scenario_report(
            estimation.estimate(inputs.observations(spark, small_dir))
        ),
        capsys,
    )
    assert (nodes(plan).count("Scan"), nodes(plan).count("Exchange")) == (1, 2)
    assert (
        "ReadSchema: struct<product:string,category:string,price:string,demand:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(product)]" in plan
    assert not re.search("Python|Pandas|Arrow|Join", " ".join(nodes(plan)))


def test_cleaning_parses_each_measure_once_without_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(preparation.clean_observations(spark, small_dir), capsys)
    assert plan.count("try_cast(") == 2 and "Exchange" not in nodes(plan)


def test_period_filters_are_pushed_down(spark, small_dir, capsys):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_query_plan(diagnostics.holdout_backtest(spark, small_dir), capsys),
        )
    )
    assert (
        "LessThan(observed_at" in pushed_filters
        and "GreaterThanOrEqual(observed_at" in pushed_filters
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiling_a_family_yields_every_pair_once(spark, medium_dir):
    catalog = read_table(spark, medium_dir, "product_catalog")
    monthly_series = substitutes.build_monthly_series(
        inputs.clean_rows(spark, medium_dir), catalog
    )
    assert_matches_statement(
        substitutes.fit_cross_effects(monthly_series, tile_products=2),
        "cross_price_effects",
        medium_dir,
    )


@pytest.mark.parametrize(
    "job",
    [scoring.lookup_estimates, scoring.score_price_plans, scoring.plan_revenue_totals],
)
def test_aqe_skew_join_splits_hot_product(spark, with_options, tmp_path, capsys, job):
    with_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    for part in range(4):
        row_ids = range(part, 4000, 4)
        add_parquet_file(
            tmp_path,
            "whatif_requests",
            [(row_id, "elastic", -0.1, day_timestamp(0)) for row_id in row_ids],
        )
        add_parquet_file(
            tmp_path,
            "price_plans",
            [(row_id, row_id, "elastic", -0.1, day_timestamp(0)) for row_id in row_ids],
        )
    result = job(
        spark,
        add_parquet_file(
            tmp_path, "price_observations", make_observations(curve_points(CURVES))
        ),
    )
    assert len(result.collect()) == 4000
    assert "skew=true" in get_query_plan(result, capsys)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_results_are_unchanged_when_broadcast_limits_are_exceeded(
    spark, rough_dir, medium_dir, monkeypatch
):
    broadcast_result = modelling.partial_pooling(spark, medium_dir).collect()
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(blocks, "MAX_BROADCAST_GROUPS", 0)
    assert_matches_statement(
        preparation.observation_context(spark, rough_dir),
        "observation_context",
        rough_dir,
    )
    assert_same_rows(modelling.partial_pooling(spark, medium_dir), broadcast_result)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job, most",
    [
        (preparation.observation_context, 2),
        (modelling.controlled_elasticity, 2),
        (modelling.instrumented_elasticity, 2),
        (modelling.debiased_elasticity, 2),
        (modelling.demand_model, 2),
        (modelling.estimator_scorecard, 3),
        (maintenance.refit_after_fixes, 3),
        (diagnostics.advice_backtest, 2),
    ],
)
def test_panel_scan_count_is_bounded(spark, small_dir, monkeypatch, job, most):
    rows_read = spark.sparkContext.accumulator(0)
    panel = inputs.observations(spark, small_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        inputs, "read_table", lambda *_: panel.mapInArrow(count_rows, panel.schema)
    )
    job(spark, small_dir).collect()
    assert 0 < rows_read.value <= most * panel.count()


def test_price_changes_and_estimates_share_one_shuffle(shuffled_columns, tmp_path):
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(UNSKEWED_CURVES))
    )
    shuffles = shuffled_columns(diagnostics.advice_backtest, data_dir)
    assert sum("product#" in columns for columns in shuffles) == 1


def test_readings_are_shuffled_with_product_titles_only_once(
    shuffled_columns, tmp_path
):
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(CURVES))
    )
    shuffles = shuffled_columns(diagnostics.duplicate_listings, data_dir)
    # Plans suffix BIGINT attributes with L, so this pattern excludes numeric product IDs.
    assert (
        sum(
            "observed_at" in columns
            for columns in shuffles
            if re.search(r"product#\d+\b", columns)
        )
        == 1
    )


def test_shared_readings_are_found_in_one_shuffle(shuffled_columns, tmp_path):
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(UNSKEWED_CURVES))
    )
    shuffles = [
        set(re.findall(r"(\w+)#", text))
        for text in shuffled_columns(diagnostics.duplicate_listings, data_dir)
    ]
    reading_columns = {"observed_at", "price", "demand"}
    payload_columns = [
        columns - reading_columns - {"bucket"}
        for columns in shuffles
        if reading_columns <= columns
    ]
    assert [
        payload_columns.count(payload)
        for payload in ({"product", "n_readings"}, {"count"})
    ] == [1, 0]


def test_refit_shuffles_smaller_of_raw_rows_and_partial_aggregates(
    shuffled_columns, tmp_path
):
    rows = make_observations(curve_points(CURVES))
    sparse_shuffles = shuffled_columns(
        maintenance.incremental_refit,
        add_parquet_file(tmp_path / "thin", "price_observations", rows),
    )
    # Aggregates from previous runs are identified by their version column.
    assert not any(
        "sxx" in columns and "version" not in columns for columns in sparse_shuffles
    )
    assert not any(
        "batch" in re.findall(r"\w+", columns) for columns in sparse_shuffles
    )
    dense_dir = add_parquet_file(tmp_path / "dense", "price_observations", rows * 20)
    dense_shuffles = shuffled_columns(maintenance.incremental_refit, dense_dir)
    assert [
        sum(" demand#" in columns for columns in shuffles)
        for shuffles in (sparse_shuffles, dense_shuffles)
    ] == [1, 0]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_streaming_requests_for_hot_product_are_scored_across_tasks(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        "whatif_requests",
        [(i, "elastic", -0.1, day_timestamp(0)) for i in range(800)],
    )
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(CURVES))
    )
    streams.stream_score_requests(spark, data_dir, output_dir=str(tmp_path / "job"))
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "job" / "table").rglob("*.parquet")
    ]
    assert sum(rows_per_task) == 800 and max(rows_per_task) < 200


def test_all_hot_keys_are_salted_regardless_of_key_count(spark):
    key_counts = spark.range(3000).selectExpr(
        "id AS key", f"{skew.DEFAULT_HOT_ROWS} + 1 + id AS n"
    )
    assert skew.find_hot_keys(key_counts, ["key"]).filter("lanes > 1").count() == 3000


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the work directory."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_work_folder_requires_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_work_folder(session, "release").startswith(
        "hdfs:///shared/release-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(make_stub_session(master, {}))
