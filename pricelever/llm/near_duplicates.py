"""Group near-duplicate documents by SimHash Hamming distance, using Golay-code bucket keys to find candidate pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, transform, xxhash64

from pricelever.llm import golay
from pricelever.llm.arrays import simhash_per_group, sizes_to_offsets
from pricelever.llm.buckets import map_groups, find_pairs_within_groups, assign_tiles
from pricelever.llm.collisions import find_key_collisions
from pricelever.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from pricelever.llm.frames import (
    ascii_words,
    broadcast_if_small,
    join_groups,
    map_batches,
    deduplicate_by_id,
    shingles,
    text_or_empty,
)
from pricelever.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 3
SLICE_ROWS = 1024
KEYS_AT_ONCE = 20_000


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy()
        offsets = sizes_to_offsets(batch["hashes"].value_lengths().to_numpy())
        fingerprints = simhash_per_group(hashes.view(np.uint64), offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
        )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, the signed 64-bit SimHash of its XXH64-hashed word shingles.

    Every occurrence of a shingle counts. A text shorter than `shingle_words` forms a single shingle, and a text with
    no words has fingerprint 0.
    """
    hashes = transform(
        shingles(ascii_words(text_or_empty(), WORD_PATTERN), shingle_words),
        lambda shingle: xxhash64(shingle),
    )
    hashed = docs.select(col("doc_id").cast("bigint"), hashes.alias("hashes"))
    return map_batches(hashed, _vote, "doc_id BIGINT, fingerprint BIGINT")


def _generate_golay_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, keys = golay.bucket_keys(batch["node"].to_numpy())
        yield pa.record_batch({"key": keys, "node": batch["node"].take(row_indices)})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build edges between distinct fingerprints, given in the `node` column.

    The edges yield the same connected components as linking all pairs within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}.")

    def build_tile_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        nodes = tiles["node"].to_numpy()
        bits = nodes.view(np.uint64)
        pairs = find_pairs_within_groups(
            tiles["tile"].to_numpy(),
            lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= max_distance,
        )
        return build_spanning_forest(*nodes[pairs])

    def to_record_batch(members: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {name: members[name].copy() for name in ("node", "bucket")}
        )

    nodes = fingerprints.select("node")
    dtype = np.dtype([("node", "i8")])
    n_keys = fingerprints.count() * golay.MAX_KEYS_PER_FINGERPRINT
    members = materialize(
        find_key_collisions(
            nodes,
            _generate_golay_keys,
            dtype,
            ["node"],
            n_keys,
            to_record_batch,
            "node LONG, bucket LONG",
        )
    )
    tiles = assign_tiles(members, slice_rows).select("tile", "node")
    return map_groups(tiles, "tile", build_tile_edges, EDGE_SCHEMA, KEYS_AT_ONCE)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are the connected components of the near-duplicate graph. Fingerprints are deduplicated before the search,
    so each is searched once regardless of how many documents share it. The output has one row per input row,
    including duplicates. Rows with a null id are grouped but never supply the `component_id`, which is null if all
    ids in the group are null. Texts with no words form one group, and long texts are not truncated. Other columns
    are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        )
    )
    components = connected_components(build_fingerprint_edges(nodes, max_distance))
    members = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n").alias("size")
    )
    duplicate_groups = materialize(groups.filter("size > 1"))
    component_ids = join_groups(
        members, duplicate_groups, ["component"], "node", size="size"
    ).select("node", "n", "component_id")
    return join_groups(
        fingerprints, materialize(component_ids), ["node"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows are first deduplicated by id, keeping the one whose text sorts last and breaking ties by the greatest JSON
    representation. Rows with a null id are always kept.
    """
    unique_docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(unique_docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated)
