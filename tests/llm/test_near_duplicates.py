"""Test SimHash grouping against an all-pairs comparison, and the collision guarantee of Golay bucket keys."""

import itertools
import random
import re

import numpy as np
import xxhash

from pricelever.llm import golay, queries
from pricelever.llm.components import connected_components
from pricelever.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    brute_force_components,
)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(min(len(words), max(len(words) - 2, 1)))
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]


def brute_force(rows):
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    return sorted(
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in brute_force_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        ).items()
    )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    bits = [1 << bit for bit in range(64)]
    error_masks = np.array(
        [sum(flipped) for n in range(4) for flipped in itertools.combinations(bits, n)],
        np.uint64,
    )
    for original in [
        0,
        2**64 - 1,
        *np.random.default_rng(21).integers(2**64, size=40, dtype=np.uint64),
    ]:
        rows, keys = golay.bucket_keys(
            (error_masks ^ np.uint64(original)).view(np.int64)
        )
        assert len(np.unique(rows[np.isin(keys, keys[rows == 0])])) == len(error_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = golay.bucket_keys(
        np.random.default_rng(31).integers(-(2**63), 2**63, size=100_000)
    )
    keys.sort()
    assert np.count_nonzero(keys[1:] == keys[:-1]) < 60


def test_each_word_has_one_or_six_nearby_codewords():
    rows, indices = golay.find_nearby_codewords(np.arange(0, 2**23, 101))
    assert set(np.bincount(rows)) == {1, 6} and len(set(indices)) == 4096


def test_fingerprint_edges_preserve_components_in_dense_buckets(spark, both_joins):
    rng = random.Random(22)
    nodes = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(2, 7)))
        for _ in range(600)
    }
    expected = brute_force_components(
        nodes, find_near_duplicate_pairs({node: node for node in nodes})
    )
    edges_df = build_fingerprint_edges(
        spark.createDataFrame([(node,) for node in nodes], "node BIGINT"),
        3,
        slice_rows=16,
    )
    assert 10 < len(set(expected.values())) < len(nodes) - 100
    assert dict(connected_components(edges_df).collect()) == {
        n: root for n, root in expected.items() if n != root
    }


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, both_joins):
    rng = random.Random(23)
    base_text = random_text(rng, 300)
    rows = [
        *edge_case_rows(),
        *[(i, f"{base_text} {random_text(rng, i % 9)}") for i in range(60)],
        (70, "Ka LO"),
        (71, "ka\n\tlo "),
    ]
    actual = group_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == brute_force(rows)


def test_handles_null_and_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, "ka lo"),
            (None, "mi"),
            (4, "ka lo"),
            (4, "ka lo"),
            (5, "KA lo"),
            (6, "ra"),
        ],
    )
    groups = group_near_duplicates(docs_df).sort("doc_id", "component_id").collect()
    assert [row.component_id for row in groups] == [None, 4, 4, 4, 4, 6]
    deduped_df = drop_near_duplicates(docs_df).sort("doc_id")
    assert deduped_df.columns == docs_df.columns and [
        row.doc_id for row in deduped_df.collect()
    ] == [None, None, 4, 6]


def test_grouping_on_empty_and_full_tables(spark, medium_dir):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
    rows = (
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in brute_force(rows)
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, medium_dir).collect()))
        == expected
    )
