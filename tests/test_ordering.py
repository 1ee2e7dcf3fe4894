"""Tests that splitting hot keys redistributes work without changing results."""

import random

import pytest
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from pricelever.operators.ordering import (
    RunningAggregate,
    assign_range_slices,
    rank_globally,
    with_running_aggregates_by_key,
)
from pricelever.operators.skew import (
    salted_join,
    materialize_split_by_skew,
    with_key_hash,
)
from tests.comparison import assert_same_rows
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    keys = ["hot"] * 900 + ["warm"] * 200 + [f"cold {i % 60}" for i in range(300)]
    rows = [
        (key, position, rng.choice([None, *range(-9, 9)]))
        for position, key in enumerate(rng.sample(keys, 1400))
    ]
    return make_df(spark, rows, "key STRING, place BIGINT, value BIGINT").repartition(
        8, "place"
    )


def test_running_aggregates_match_window_functions(skewed):
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "low": RunningAggregate("min", "value"),
        "high": RunningAggregate("max", "value + place", False),
    }
    over_clause = "OVER (PARTITION BY key ORDER BY place DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {})".format
    expected = skewed.selectExpr(
        "*",
        f"sum(value) {over_clause('CURRENT ROW')}",
        f"min(value) {over_clause('CURRENT ROW')}",
        f"max(value + place) {over_clause('1 PRECEDING')}",
    )
    assert_same_rows(
        with_running_aggregates_by_key(skewed, ["key"], [desc("place")], **aggregates),
        expected,
    )


def test_running_aggregates_accept_precomputed_counts_for_key_subset(skewed):
    df = skewed.withColumn("side", expr("place % 3"))
    keys = ["key", "side"]
    key_counts = df.groupBy("key").agg(count("*").alias("n"))
    result = with_running_aggregates_by_key(
        df, keys, ["place"], key_counts, total=RunningAggregate("sum", "value")
    )
    assert_same_rows(
        result,
        df.selectExpr("*", "sum(value) OVER (PARTITION BY key, side ORDER BY place)"),
    )


def test_ranks_have_no_gaps_or_ties(skewed):
    ranked_df, row_count = rank_globally(skewed, ["place"])
    assert row_count == 1400
    assert_same_rows(
        ranked_df.select("place", "rank"),
        [(position, position + 1) for position in range(1400)],
    )


def test_identical_rows_are_split_across_range_slices(skewed):
    slice_counts = (
        assign_range_slices(skewed.select("key"), ["key"]).groupBy("slice").count()
    )
    assert max(row["count"] for row in slice_counts.collect()) < 450


@pytest.mark.parametrize(
    "how, absent", [("inner", "cold 1"), ("left", "cold 1"), ("left", "hot")]
)
def test_salted_join_matches_regular_join_without_partition_skew(skewed, how, absent):
    key_counts = skewed.groupBy("key").agg(count("*").alias("n"))
    lookup_df = key_counts.filter(col("key") != absent)
    joined_df = salted_join(skewed, lookup_df, ["key"], "place", how, key_counts)
    assert_same_rows(
        joined_df.select("key", "place", "value", "n"),
        skewed.join(lookup_df, "key", how),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 450
    )


def test_split_by_skew_preserves_rows_and_distributes_hot_key_duplicates(spark):
    # The cold keys deliberately look like salt values.
    cold_rows = [(str(i % 200), i) for i in range(400)] + [(None, 0)] * 30
    hot_rows = [("hot", 0)] * 900
    df = make_df(spark, cold_rows + hot_rows, "key STRING, value BIGINT").repartition(
        16
    )
    key_counts = (
        with_key_hash(df, ["key"]).groupBy("key_hash").agg(count("*").alias("n"))
    )
    cold_df, hot_df = materialize_split_by_skew(df, "key", key_counts)
    assert_same_rows(cold_df, cold_rows)
    assert_same_rows(
        cold_df.groupBy("key").count(), [(str(i), 2) for i in range(200)] + [(None, 30)]
    )
    assert_same_rows(hot_df.groupBy("key", "value").count(), [("hot", 0, 900)])
    assert (
        max(
            row["count"]
            for row in hot_df.groupBy(spark_partition_id()).count().collect()
        )
        < 450
    )
