"""Test that a hot key covering a third of the corpus is spread across tasks without changing results."""

import random

import pytest

from pricelever.llm import frames
from pricelever.llm.contamination import find_overlap
from pricelever.llm.near_duplicates import group_near_duplicates
from pricelever.llm.repeats import remove_repeats
from tests.comparison import assert_same_rows
from tests.conftest import SPLITTING_OPTIONS
from tests.llm.corpora import make_documents_df, random_text


@pytest.fixture
def split_everything(monkeypatch, with_options):
    def apply():
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        with_options(
            SPLITTING_OPTIONS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
        )

    return apply


def test_salted_join_spreads_hot_key_without_key_statistics(spark, split_everything):
    split_everything()
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id, 2999)) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1500, "c")], "key BIGINT, value STRING"
    )
    joined_df = frames.broadcast_or_salted_join(
        skewed_df, lookup_df, "key", "id", "left"
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_ids = [
        row.task
        for row in joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
        if row.key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


@pytest.mark.parametrize(
    "operator", [find_overlap, group_near_duplicates, remove_repeats]
)
def test_splitting_hot_key_preserves_results(spark, split_everything, operator):
    rng = random.Random(35)
    duplicate_text = random_text(rng, 60, "bb")
    docs_df = make_documents_df(
        spark,
        [
            (i, random_text(rng, 60, "bb") if i % 3 else duplicate_text)
            for i in range(150)
        ]
        + [(150, None)],
    )
    benchmark_df = spark.createDataFrame(
        [(1, duplicate_text), (2, duplicate_text)], "item_id BIGINT, text STRING"
    )
    args = (docs_df, benchmark_df) if operator is find_overlap else (docs_df,)
    expected = operator(*args).collect()
    split_everything()
    actual = operator(*args).collect()
    assert len(actual) == 151 and sorted(actual) == sorted(expected)
