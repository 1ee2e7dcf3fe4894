"""Test context-tree weighting against its recursive definition, and the unigram baseline against token counts."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count, expr, lit, median

from pricelever.llm import context_tree, queries
from pricelever.llm.likelihood import score_texts
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b"\n"]


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the current byte, previous `depth` bytes in reverse order, bit) for each encoded bit."""
    stream = b"\n" * depth + b" ".join(tokens(text))
    for pos in range(depth, len(stream)):
        bits = f"{stream[pos]:08b}"
        yield from (
            (bits[:i], stream[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


def log_weighted_probability(event_counts, depth):
    """Compute the log weighted probability of (context, bit) counts using the recursive CTW definition."""
    zeros, ones = (
        sum(n for (_, bit), n in event_counts.items() if bit == value)
        for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if not depth:
        return log_kt
    children = defaultdict(Counter)
    for (context, bit), n in event_counts.items():
        children[context[0]][context[1:], bit] += n
    log_split = sum(
        log_weighted_probability(child, depth - 1) for child in children.values()
    )
    return (
        max(log_kt, log_split)
        + math.log1p(math.exp(-abs(log_kt - log_split)))
        - math.log(2)
    )


@pytest.mark.parametrize(
    ("depth", "broadcast_keys"), [(0, 0), (2, 10), (5, 2**19), (6, 100)]
)
def test_score_is_the_ratio_of_weighted_probabilities(spark, depth, broadcast_keys):
    rng = random.Random(6)
    rows = [
        *enumerate(random_text(rng, 8) for _ in range(12)),
        (12, "Nöt SEEN\tbefore"),
        (15, None),
        (16, "a"),
    ]
    trees = defaultdict(Counter)
    for prefix, context, bit in (
        event for i, text in rows if i % 3 for event in iter_bit_contexts(text, depth)
    ):
        trees[prefix][context, bit] += 1

    scores_df = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 3 != 0, depth, broadcast_keys
    )
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    for doc_id, text in rows[9:]:
        expected = sum(
            log_weighted_probability(trees[prefix] + Counter([(context, bit)]), depth)
            - log_weighted_probability(trees[prefix], depth)
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        assert scores[doc_id] == pytest.approx(expected / math.log(10), rel=1e-9)


def test_next_byte_probabilities_sum_to_one(spark):
    counts = dict.fromkeys(
        [
            context * 256 + byte
            for context in (0x6162, 0x7A62, 0x7A7A)
            for byte in range(256)
        ],
        0,
    )
    counts |= {0x616263: 40, 0x616220: 3, 0x636263: 7}
    model_df = context_tree.add_log_probabilities(
        spark.createDataFrame(list(counts.items()), "key BIGINT, n BIGINT"), 2
    )
    totals_df = model_df.groupBy(expr("key DIV 256")).agg(
        expr("sum(pow(10, value)) AS total"), count("*").alias("n")
    )
    assert [
        row.total for row in totals_df.filter("n = 256").collect()
    ] == pytest.approx([1, 1, 1])


def test_baseline_handles_edge_cases_and_duplicate_rows(spark, both_joins):
    rows = [
        *edge_case_rows(),
        (1, "Ka KA ka unseen"),
        (2, "lo lo"),
        (2, "lo lo"),
        (None, "mi ka"),
    ]
    counts = Counter(
        token for i, text in rows if i not in (1, None) for token in tokens(text)
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                    for t in tokens(text)
                )
            ),
        )
        for doc_id, text in sorted(rows, key=lambda row: row[0] or 0)
    ]
    actual = (
        score_texts(make_documents_df(spark, rows), col("doc_id") != 1, 2, 50)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[:5] for row in actual] == expected
    assert all(row.score < 0 < row.bits_per_byte for row in actual)


def test_score_texts_handles_empty_training_set(spark):
    assert score_texts(make_documents_df(spark, []), lit(True), depth=1).isEmpty()
    [row] = score_texts(
        make_documents_df(spark, [(1, "ab c")]), lit(False), depth=1
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )


def test_text_likelihood_query_excludes_held_out_split_from_counts(spark, small_dir):
    tokens_by_doc = {
        row.doc_id: tokens(row.text)
        for row in queries.read(spark, small_dir, "documents").collect()
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in tokens_by_doc}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in doc_tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, doc_tokens):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(base_score),
        )

    actual = sorted(
        row[:6] for row in queries.text_likelihood(spark, small_dir).collect()
    )
    assert actual == [
        build_expected_row(*item) for item in sorted(tokens_by_doc.items())
    ]


def test_held_out_prose_has_low_bits_per_byte(spark, medium_dir):
    scores_df = queries.text_likelihood(spark, medium_dir).filter("held_out")
    labelled_df = scores_df.join(queries.read(spark, medium_dir, "labels"), "doc_id")
    median_bits_per_byte = dict(
        labelled_df.groupBy("quality").agg(median("bits_per_byte")).collect()
    )
    assert median_bits_per_byte[1] < 3
