"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelever.llm import queries
from pricelever.llm.burrows_wheeler import compute_bounded_lcp, sort_suffixes
from pricelever.llm.repeats import remove_repeats
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def brute_force(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), list(map(tuple, spans)), np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def collect_sorted_rows(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in df.sort("doc_id").collect()
    ]


@given(st.text("ab\0", min_size=1, max_size=80), st.integers(1, 24))
@settings(deadline=None, max_examples=300)
def test_bounded_lcp_matches_brute_force(text, threshold):
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes = sort_suffixes(data, threshold)
    rotations = [
        (text * (threshold + 1))[start : start + threshold] for start in suffixes
    ]
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(rotations)),
    ]
    assert rotations == sorted(rotations) and sorted(suffixes) == list(range(len(text)))
    assert compute_bounded_lcp(data[suffixes - 1], threshold).tolist() == expected


def test_repeated_passages_and_edge_cases_match_brute_force(spark, both_joins):
    rng = random.Random(11)
    passage = random_text(rng, 60, "bb")
    banner = random_text(rng, 40)[:93]
    rows = [
        *edge_case_rows(),
        *[
            (
                i,
                f"{random_text(rng, 30)}{passage[i : 2 * i + 70]}{random_text(rng, 5, 'cc')}",
            )
            for i in range(60)
        ],
        *[
            (100 + i, f"{random_text(rng, 20)} {banner} {random_text(rng, 20)}")
            for i in range(150)
        ],
        *[(-i, passage) for i in range(1, 40)],
        (300, "q" * 99),
        (301, "q" * 100),
        (302, "r" * 101),
    ]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), max_per_anchor=8)
    ) == list(brute_force(rows, 100))


@pytest.mark.parametrize(("length", "max_per_anchor"), [(2, 512), (9, 1), (14, 512)])
def test_dense_repeats_over_small_alphabet_match_brute_force(
    spark, length, max_per_anchor
):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("aé", [5, 1], k=rng.randrange(120)))) for i in range(60)
    ]
    result = remove_repeats(make_documents_df(spark, rows), length, max_per_anchor)
    assert collect_sorted_rows(result) == list(brute_force(rows, length))


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(random.Random(12), 50)
    actual = collect_sorted_rows(
        remove_repeats(
            make_documents_df(
                spark, [(None, text), (1, text), (1, text), (1, None), (2, text)]
            )
        )
    )
    assert [(row[0], row[3]) for row in actual] == [
        (None, text.encode()),
        (1, text.encode()),
        (2, b""),
    ]


def test_empty_and_full_tables(spark, small_dir):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 100)
    ]
    assert (
        sorted(map(tuple, queries.repeated_substrings(spark, small_dir).collect()))
        == expected
    )
