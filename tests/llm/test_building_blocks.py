"""Tests for connected components, bucket tiling and the array helpers."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelever.llm import arrays, collisions
from pricelever.llm.buckets import assign_tiles
from pricelever.llm.components import EDGE_SCHEMA, connected_components
from pricelever.llm.words import normalize, hash_words
from tests.llm.corpora import brute_force_components


def test_connected_components_on_chains_stars_and_random_edges(spark, both_joins):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(-100, 200)),
        *itertools.pairwise(shuffled),
        *[(2999, leaf) for leaf in range(2000, 2500)],
        *[(rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(320)],
        (5000, 5000),
    ]
    expected = brute_force_components(itertools.chain(*edges), edges)
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).isEmpty()


def test_tiles_are_bounded_and_cover_all_unconnected_pairs(spark):
    members_df = spark.range(400).selectExpr(
        "id AS node", "if(id < 300, 0, id % 20 + 1) AS bucket"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, 10, joined="node < 270").collect():
        tiles[row.tile].append(row.node)
    covered_pairs = {
        pair
        for nodes in tiles.values()
        for pair in itertools.combinations(sorted(nodes), 2)
    }
    assert max(map(len, tiles.values())) < 40
    assert {(a, b) for b in range(270, 300) for a in range(b)} <= covered_pairs
    assert {(a, a + 20) for a in range(300, 380)} <= covered_pairs


def test_already_connected_members_produce_no_tiles(spark):
    assert assign_tiles(
        spark.range(500).selectExpr("id AS node", "7 AS bucket"), 10, joined="true"
    ).isEmpty()


@given(st.lists(st.sampled_from([0, 1, 2, 3, 254, 255, 256, 700]), max_size=6))
@settings(deadline=None, max_examples=30)
def test_simhash_per_group_sets_majority_bits(sizes):
    hashes = np.random.default_rng(0).integers(
        2**64, size=sum(sizes), dtype=np.uint64
    ) | np.uint64(1)
    offsets = arrays.sizes_to_offsets(np.array(sizes, int))
    groups = [hashes[a:b].tolist() for a, b in itertools.pairwise(offsets)]
    expected = [
        sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in g) > len(g))
        for g in groups
    ]
    assert arrays.simhash_per_group(hashes, offsets).tolist() == expected


@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 9), st.integers(1, 9))
@settings(deadline=None)
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_rows, target_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_key(
            table.to_batches(batch_rows), "key", target_rows
        )
    ]
    assert list(itertools.chain(*batches)) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in itertools.pairwise(batches)
    )


def test_preaggregate_counts_preserves_totals_when_buffer_fills(monkeypatch):
    monkeypatch.setattr(arrays, "MAX_PENDING_ROWS", 8)
    tables = [
        pa.table({"key": list(range(size)), "n": [1] * size})
        for size in (3, 3, 3, 12, 2, 5)
    ]
    totals = Counter()
    for batch in arrays.preaggregate_counts(tables, ["key"]):
        totals.update(dict(zip(*batch.to_pydict().values(), strict=True)))
    assert totals == Counter(
        key for table in tables for key in table["key"].to_pylist()
    )


def test_word_hash_is_independent_of_position():
    texts = pa.array(["One, two one", "", "!! TWO  三四 one", "三"])
    hashes, offsets = hash_words(*normalize(texts, np.strings.isalnum))
    assert offsets.tolist() == [0, 3, 3, 7, 8]
    assert [hashes.tolist().index(value) for value in hashes] == [
        0,
        1,
        0,
        1,
        4,
        5,
        0,
        4,
    ]


def test_find_key_collisions_returns_all_members_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(collisions, "KEYS_AT_ONCE", 500)
    # A third of the members share one key, a third share two keys in pairs, and a third share none.
    key_exprs = [
        "if(id % 3 = 0, 0, if(id % 3 = 1, id DIV 6 + 1, -id))",
        "if(id % 3 = 1, id DIV 6 + 9000, -9000 - id)",
    ]
    input_df = spark.range(3000, numPartitions=4).selectExpr(
        "id", f"explode(array({', '.join(key_exprs)})) AS source"
    )

    def hash_keys(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "key": arrays.mix64(batch["source"].to_numpy().view(np.uint64)),
                    "id": batch["id"],
                }
            )

    def to_record_batch(members):
        return pa.record_batch(
            {name: members[name].copy() for name in ("id", "bucket")}
        )

    fields = np.dtype([("id", "i8")])
    buckets = defaultdict(list)
    collisions_df = collisions.find_key_collisions(
        input_df,
        hash_keys,
        fields,
        ["id"],
        6000,
        to_record_batch,
        "id LONG, bucket LONG",
    )
    for member, bucket in sorted(collisions_df.collect()):
        buckets[bucket].append(member)
    assert sorted(buckets.values()) == [
        list(range(0, 3000, 3)),
        *([first, first + 3] for first in range(1, 3000, 6)),
    ]
