"""Tests for the quality rule ensemble and the text statistics it uses as features."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, struct

from pricelever.llm import quality, queries
from pricelever.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from pricelever.llm.text_statistics import text_statistics
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT").withColumn(
        "text", lit("extra")
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents_df(spark, [(1, "Go go go go!\n\n7 $\n7 $"), (2, None)])
    text_stats, null_stats = [
        row[0].asDict() for row in docs.select(text_statistics(col("text"))).collect()
    ]
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "n_words": 6,
            "word_length": 16 / 6,
            "words_per_line": 2,
            "repeated_word_share": 4 / 6,
            "top_word_share": 4 / 6,
            "stutter_share": 4 / 6,
            "repeated_triple_share": 1 / 6,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
            "capital_share": 1 / 21,
            "digit_share": 2 / 21,
            "space_share": 8 / 21,
            "stop_share": 0,
            "exclamation_share": 1 / 21,
            "symbol_share": 2 / 21,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(13)
    design = rng.random((2000, 12)) < 0.4
    outcome = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * design[:, 0] + 2 * design[:, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(design, outcome, 0.02)
    residual = outcome - 1 / (1 + np.exp(-intercept - design @ weights))
    gradient = residual @ design / len(outcome)
    assert np.flatnonzero(weights).tolist() == [
        0,
        1,
    ] and residual.mean() == pytest.approx(0, abs=1e-4)
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() < 0.02
    )


def test_learned_conjunction_compiles_to_spark_expression(spark):
    rng = np.random.default_rng(14)
    features = {name: rng.random(3000) for name in "abc"}
    model = fit_rules(
        features, ((features["a"] > 0.6) & (features["b"] <= 0.3)).astype(float)
    )
    test_df = spark.createDataFrame(
        [(0.9, 0.1, 0.5), (0.9, 0.5, 0.5), (0.4, 0.1, 0.5)],
        "a DOUBLE, b DOUBLE, c DOUBLE",
    )
    scored_df = test_df.select(model.probability(struct("a", "b", "c")))
    assert [row[0] for row in scored_df.collect()] == pytest.approx([1, 0, 0], abs=0.05)
    assert len(model.weights) <= 8 and " c " not in str(model)


def test_held_out_accuracy(spark, large_dir):
    scores = queries.quality_scores(spark, large_dir).filter("held_out")
    result = scores.join(queries.read(spark, large_dir, "labels"), "doc_id").toPandas()
    error_rate = (result.predicted != result.quality).mean()
    baseline_error_rate = 1 - result.quality.mean()
    assert error_rate < 0.4 * baseline_error_rate


def test_scores_match_rules_fitted_without_held_out_labels(spark, medium_dir, tmp_path):
    docs, labels_df = (
        queries.read(spark, medium_dir, name) for name in ("documents", "labels")
    )
    stats_by_id = dict(docs.select("doc_id", text_statistics(col("text"))).collect())
    held_out = tuple(
        doc_id for doc_id in stats_by_id if zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    model = quality.fit(docs, labels_df.filter(f"doc_id NOT IN {held_out}"))
    flipped_df = labels_df.withColumn(
        "quality", expr(f"if(doc_id IN {held_out}, 1 - quality, quality)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, stats):
        matches = {
            rule: all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
            for rule in model.weights
        }
        score = 1 / (
            1
            + math.exp(
                -model.intercept
                - sum(model.weights[rule] for rule in matches if matches[rule])
            )
        )
        return doc_id, doc_id in held_out, pytest.approx(score), int(score >= 0.3)

    actual = sorted(map(tuple, queries.quality_scores(spark, str(tmp_path)).collect()))
    assert model.weights and actual == [
        build_expected_row(*item) for item in sorted(stats_by_id.items())
    ]


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(15)
    # Documents with odd IDs contain synthetic low-quality text.
    rows = [
        (i, random_text(rng, 40).replace(" ", "$$$ " if i % 2 else " "))
        for i in range(80)
    ]
    label_rows = [(i, 1 - i % 2) for i in range(60)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (777, 0),
        (9000, 0),
    ]
    docs = make_documents_df(spark, rows * 2 + edge_case_rows() + [(None, "no id")])
    model = quality.fit(docs, labels(spark, label_rows * 2), max_rows=50)
    assert model == quality.fit(
        docs.repartition(3), labels(spark, label_rows[::-1]), max_rows=50
    )
    scores = dict(docs.select("doc_id", quality.score(col("text"), model)).collect())
    assert (
        all(0 < score < 1 for score in scores.values()) and scores[9000] == scores[9001]
    )
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(60, 80))


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1)], 0.75)])
def test_handles_insufficient_training_data(spark, marks, expected):
    docs = make_documents_df(spark, [(1, "ka lo")])
    assert (
        quality.fit(make_documents_df(spark, []), labels(spark, marks)).intercept == 0
    )
    model = quality.fit(docs, labels(spark, marks))
    assert docs.select(quality.score(col("text"), model)).first()[0] == pytest.approx(
        expected
    )
