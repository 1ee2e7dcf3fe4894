"""Tests that sampled segmentations round-trip exactly and follow the distribution computed by enumeration."""

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from pricelever.llm import queries, segmentation
from pricelever.llm.pieces import DEFAULT_MODEL, load_vocabulary
from pricelever.llm.segmentation import decode, sample_segmentations
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(params=["whole", "in stretches"])
def both_searches(request, monkeypatch):
    if request.param == "in stretches":
        monkeypatch.setattr(segmentation, "STRETCH_BYTES", 3)
    return request.param


def enumerate_segmentations(text, vocabulary, alpha=1.0):
    """Return the probability of every segmentation of a short ASCII text."""
    piece_ids = {
        piece: i for i, piece in enumerate(vocabulary.surfaces.to_pylist()) if piece
    }

    def enumerate_paths(suffix):
        prefix_sizes = [
            size for size in range(1, len(suffix) + 1) if suffix[:size] in piece_ids
        ]
        return (
            [
                (piece_ids[suffix[:size]], *tail)
                for size in prefix_sizes
                for tail in enumerate_paths(suffix[size:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(alpha * vocabulary.log_weights[list(path)].sum())
        for path in enumerate_paths(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary):
    rows = [
        *edge_case_rows(),
        (1, "  two spaces  "),
        (2, random_text(random.Random(7), 300, "bb")),
        (None, "no id at all"),
    ]
    samples = sample_segmentations(make_documents_df(spark, rows), vocabulary)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    samples_by_doc = defaultdict(set)
    for row in samples.withColumn("decoded", decode(col("ids"), vocabulary)).collect():
        assert row.round_trip and row.decoded == tokenizer.decode(row.ids) == (
            dict(rows)[row.doc_id] or ""
        )
        assert (
            row.n_pieces == len(row.ids)
            and row.log_probability <= 0
            and row.log_inclusion <= 0
        )
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    for doc_id, text in rows:
        n_segmentations = (
            1
            if not text
            else (
                len(enumerate_segmentations(text, vocabulary))
                if len(text) < 10
                else math.inf
            )
        )
        assert len(samples_by_doc[doc_id]) == min(n_segmentations, 3)


def test_large_sample_count_returns_all_segmentations(spark, vocabulary, both_searches):
    exact_probs = enumerate_segmentations("on the", vocabulary, 1.0)
    actual = sample_segmentations(
        make_documents_df(spark, [(1, "on the")]),
        vocabulary,
        samples=len(exact_probs) + 3,
    ).collect()
    assert len(actual) == len(exact_probs) and all(
        row.log_inclusion == 0 for row in actual
    )
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in actual
    } == pytest.approx(exact_probs)


def test_sampling_is_without_replacement_and_inclusion_weights_are_unbiased(
    spark, vocabulary, both_searches
):
    # Chunked search processes one text at a time, so use fewer trials and a correspondingly wider tolerance.
    trials, tolerance = (20_000, 0.012) if both_searches == "whole" else (2_000, 0.038)
    exact_probs = enumerate_segmentations("in a", vocabulary, 0.1)
    samples = sample_segmentations(
        make_documents_df(spark, [(i, "in a") for i in range(trials)]),
        vocabulary,
        3,
        0.1,
    ).collect()
    sample_counts = Counter((row.sample, tuple(row.ids)) for row in samples)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / trials
        )
    for path, p in exact_probs.items():
        second_draw_prob = sum(
            q * p / (1 - q)
            for other_path, q in exact_probs.items()
            if other_path != path
        )
        assert sample_counts[1, path] / trials == pytest.approx(p, abs=tolerance)
        assert sample_counts[2, path] / trials == pytest.approx(
            second_draw_prob, abs=tolerance
        )
        assert estimated_probs[path] == pytest.approx(p, abs=tolerance)


@pytest.mark.parametrize(
    "unit",
    [random_text(random.Random(34), 3000, "bb"), "=", "да"],
    ids=["prose", "rule", "unbroken"],
)
def test_encodes_large_text_with_bounded_memory(vocabulary, unit):
    batch = pa.record_batch(
        {"doc_id": [1], "text": [unit * (4_000_000 // len(unit.encode()))], "seed": [0]}
    )
    tracemalloc.start()
    samples = list(segmentation._encode_block(batch, vocabulary, 3, 1.0))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 130_000_000 and all(
        sample["round_trip"][0].as_py() for sample in samples
    )
    assert (
        len({sample["ids"].flatten().to_numpy().tobytes() for sample in samples}) == 3
    )


def test_sampling_is_independent_of_row_order_and_partitioning(spark, vocabulary):
    rng = random.Random(8)
    rows = [(i, random_text(rng, 400)) for i in range(12)]

    def collect_samples(df, **options):
        return sorted(
            sample_segmentations(df, vocabulary, **options).distinct().collect()
        )

    baseline = collect_samples(make_documents_df(spark, rows).coalesce(1))
    assert baseline == collect_samples(
        make_documents_df(spark, rows[::-1] * 2).repartition(5)
    )
    assert baseline != collect_samples(make_documents_df(spark, rows), seed=1)


def test_decode_handles_edge_case_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_pieces[0xC3])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, -4, 10**6, 2],), ([lead_byte_id],)],
        "ids ARRAY<INT>",
    )
    assert [
        row[0] for row in ids_df.select(decode(col("ids"), vocabulary)).collect()
    ] == [None, "", "", "�"]


def test_empty_and_full_tables(spark, vocabulary, small_dir):
    assert sample_segmentations(make_documents_df(spark, []), vocabulary).isEmpty()
    report = (
        queries.sampled_pieces(spark, small_dir)
        .selectExpr("count(DISTINCT doc_id)", "every(round_trip)")
        .first()
    )
    assert tuple(report) == (queries.read(spark, small_dir, "documents").count(), True)
