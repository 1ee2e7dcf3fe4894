"""Group embeddings by a cosine similarity threshold, with exact results, using dot products of 8-bit codes.

Vectors are deduplicated, and each is assigned to a *tile*, a size-bounded partition of its nearest centroid's cell.
A tile's own vectors are its *hosts* (the build side). Their codes are replicated as *visitors* (the probe side) to
the later tiles that cannot be pruned by distance. Within a tile, the error bounds from `quantised` resolve nearly
every pair. Original vectors are fetched only to verify the uncertain pairs in double precision.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, xxhash64

from pricelever.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    owners,
)
from pricelever.llm.buckets import map_cogrouped_tiles
from pricelever.llm.components import connected_components, build_spanning_forest
from pricelever.llm.frames import broadcast_if_small, join_groups
from pricelever.llm.quantised import (
    QuantisedVectors,
    cosine_similarities,
    classify_tile_pairs,
    quantise,
    l2_normalize,
    cast_codes_to_float,
)
from pricelever.llm.vectors import (
    to_matrix,
    by_dimensions,
    sample_by_id,
    select_valid_vectors,
)
from pricelever.workspace import materialize

MIN_COSINE = 0.9
# Approximate number of vector elements per tile, and the maximum size of a matrix product or list of pairs.
TILE_VALUES = 2**21
MIN_CELLS, MAX_CELLS = 8, 1024
# Sample size per centroid, and the maximum number of leading dimensions used to fit the centroids.
SAMPLE_PER_CELL, CENTRE_DIMENSIONS = 8, 1024
_CODE_SCHEMA = "node BIGINT, copies BIGINT, dimensions INT, codes BINARY, scale FLOAT, error FLOAT, cell INT"
_MATCH_SCHEMA = (
    "node BIGINT, parent BIGINT, n_links BIGINT, tile BIGINT, doubts ARRAY<INT>"
)


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `width`. This never increases pairwise distances."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0))))


def _fit_centroids(distinct_df: DataFrame, tile_values: int) -> np.ndarray:
    """Fit spherical k-means on a bounded sample. The centroids affect only pruning efficiency, not the result."""
    n_vectors, n_values, max_dims = distinct_df.selectExpr(
        "count(*)", "sum(dimensions)", "max(dimensions)"
    ).first()
    n_cells = min(max(math.ceil((n_values or 0) / tile_values), MIN_CELLS), MAX_CELLS)
    width = min(max_dims or 1, CENTRE_DIMENSIONS)
    slice_expr = f"slice(embedding, 1, {width}) AS embedding"
    sample = sample_by_id(distinct_df, n_vectors, SAMPLE_PER_CELL * n_cells).selectExpr(
        "vec_id", "dimensions", slice_expr
    )
    batches = (
        sample.filter("exists(embedding, x -> x != 0)")
        .toArrow()
        .sort_by("vec_id")
        .to_batches()
    )
    parts = [
        l2_normalize(to_matrix(part["embedding"]))
        for batch in batches
        for part in by_dimensions(batch)
    ]
    points = np.vstack(
        [_pad_or_truncate(part, width) for part in parts] or [np.ones(width)]
    )
    # Farthest-first initialisation: each seed is the point least similar to the previous seeds.
    seeds, max_similarity = [0], points @ points[0]
    while len(seeds) < min(n_cells, len(points)):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    centres = points[seeds]
    for _ in range(3):
        np.add.at(centres, (points @ centres.T).argmax(axis=1), points)
        centres /= np.maximum(
            np.linalg.norm(centres, axis=1, keepdims=True), np.finfo(float).tiny
        )
    return centres


def _quantise_batches(
    batches: Iterable[pa.RecordBatch], centres: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in itertools.chain.from_iterable(map(by_dimensions, batches)):
        unit_vectors = l2_normalize(to_matrix(batch["embedding"]))
        codes, scale, error = quantise(unit_vectors)
        cell = (
            (_pad_or_truncate(unit_vectors, centres.value.shape[1]) @ centres.value.T)
            .argmax(axis=1)
            .astype(np.int32)
        )
        packed = to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        metadata = {
            "node": batch["vec_id"],
            "copies": batch["copies"],
            "dimensions": batch["dimensions"],
        }
        yield pa.record_batch(
            metadata | {"codes": packed, "scale": scale, "error": error, "cell": cell}
        )


def _unpack_quantised(batch: pa.RecordBatch) -> QuantisedVectors:
    codes = flatten_bytes(batch["codes"])[0].view(np.int8).reshape(len(batch), -1)
    return QuantisedVectors(codes, batch["scale"].to_numpy(), batch["error"].to_numpy())


def _assign_candidate_cells(
    batches: Iterable[pa.RecordBatch], centres: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add a `cells` column listing the cells that may contain matches, from each vector's own cell onwards.

    A match lies within the Euclidean distance implied by the threshold, so another cell is a candidate only if the
    hyperplane bisecting the two centroids is within that distance.
    """
    centroids = centres.value
    radius = math.sqrt(2 - 2 * threshold)
    sq_norms = np.square(centroids).sum(axis=1)
    distances = np.sqrt(
        np.abs(sq_norms[:, None] + sq_norms - 2 * centroids @ centroids.T) + 1e-12
    )
    for batch in itertools.chain.from_iterable(map(by_dimensions, batches)):
        vectors = _unpack_quantised(batch)
        cell = batch["cell"].to_numpy()
        similarity = (
            _pad_or_truncate(
                vectors.codes * vectors.scale[:, None].astype(float), centroids.shape[1]
            )
            @ centroids.T
        )
        margin = similarity[np.arange(len(batch)), cell, None] - similarity
        is_near = (margin <= (radius + vectors.error[:, None]) * distances[cell]) & (
            np.arange(len(centroids)) >= cell[:, None]
        )
        yield batch.append_column(
            "cells",
            to_list_array(
                is_near.nonzero()[1].astype(np.int32),
                sizes_to_offsets(is_near.sum(axis=1)),
            ),
        )


class _EdgeAccumulator:
    """Incrementally reduces the edges found in one tile to per-node counts and a spanning forest."""

    def __init__(self, hosts: pa.RecordBatch):
        self.tile = hosts["tile"][0]
        self.nodes = hosts["node"].to_numpy()
        self.copies = hosts["copies"].to_numpy()
        self.n_links = np.zeros(len(hosts), np.int64)
        self.roots = np.arange(len(hosts))

    def _rows(
        self,
        nodes: np.ndarray,
        parents: np.ndarray,
        n_links: np.ndarray,
        is_uncertain: np.ndarray,
    ) -> pa.RecordBatch:
        n_uncertain = is_uncertain.sum(axis=1)
        uncertain_hosts = to_list_array(
            is_uncertain.nonzero()[1].astype(np.int32), sizes_to_offsets(n_uncertain)
        )
        columns = {
            "node": nodes,
            "parent": parents,
            "n_links": n_links,
            "tile": pa.repeat(self.tile, len(nodes)),
        }
        return pa.record_batch(columns | {"doubts": uncertain_hosts}).filter(
            (n_links > 0) | (n_uncertain > 0)
        )

    def visited(
        self, visitors: pa.RecordBatch, is_match: np.ndarray, is_uncertain: np.ndarray
    ) -> pa.RecordBatch:
        """Record the visitor-to-host edges in `is_match` and return the visitors' match rows."""
        nodes = visitors["node"].to_numpy()
        n_links = is_match @ self.copies
        self.n_links += visitors["copies"].to_numpy() @ is_match
        first_root = self.roots[is_match.argmax(axis=1)]
        rows, columns = (is_match & (self.roots != first_root[:, None])).nonzero()
        forest = build_spanning_forest(first_root[rows], self.roots[columns])
        root_mapping = np.arange(len(self.roots))
        root_mapping[forest["node"].to_numpy()] = forest["parent"].to_numpy()
        self.roots = root_mapping[self.roots]
        return self._rows(
            nodes,
            np.where(n_links > 0, self.nodes[first_root], nodes),
            n_links,
            is_uncertain,
        )

    def of_hosts(self) -> pa.RecordBatch:
        """Return the hosts' match rows. Call this after all visitors have been processed."""
        return self._rows(
            self.nodes,
            self.nodes[self.roots],
            self.n_links,
            np.zeros((len(self.nodes), 0), bool),
        )


def _slice_batch(
    batch: pa.RecordBatch, n_hosts: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    chunk_size = max(TILE_VALUES // n_hosts, 1)
    return (
        (start, batch.slice(start, chunk_size))
        for start in range(0, len(batch), chunk_size)
    )


def _compare_quantised(
    hosts: pa.RecordBatch, visitors: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare the quantised codes of a tile's hosts with each other and with those of its visitors."""
    accumulator = _EdgeAccumulator(hosts)
    host_vectors = cast_codes_to_float(_unpack_quantised(hosts))
    for batch in itertools.chain([hosts], visitors):
        for start, chunk in _slice_batch(batch, len(hosts)):
            rows, is_match, is_uncertain = classify_tile_pairs(
                _unpack_quantised(chunk), host_vectors, threshold
            )
            if len(rows):
                is_new_pair = (
                    start + rows[:, None] < np.arange(len(hosts))
                    if batch is hosts
                    else True
                )
                yield accumulator.visited(
                    chunk.take(rows), is_match & is_new_pair, is_uncertain & is_new_pair
                )
    yield accumulator.of_hosts()


def _verify_uncertain_pairs(
    hosts: pa.RecordBatch, visitors: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each visitor's uncertain pairs (the host indices in `doubts`) using the original vectors."""
    accumulator = _EdgeAccumulator(hosts)
    host_vectors = to_matrix(hosts["embedding"])
    for _, chunk in itertools.chain.from_iterable(
        _slice_batch(batch, len(hosts)) for batch in visitors
    ):
        vectors = to_matrix(chunk["embedding"])
        host_indices = chunk["doubts"].flatten().to_numpy()
        pairs = np.stack(
            [
                owners(sizes_to_offsets(chunk["doubts"].value_lengths().to_numpy())),
                host_indices,
            ]
        )
        is_match = np.zeros((len(chunk), len(hosts)), bool)
        for left, right in np.array_split(
            pairs, len(host_indices) * host_vectors.shape[1] // TILE_VALUES + 1, axis=1
        ):
            is_match[left, right] = (
                cosine_similarities(vectors[left], host_vectors[right]) >= threshold
            )
        yield accumulator.visited(chunk, is_match, is_match[:, :0])
    yield accumulator.of_hosts()


def assign_vectors_to_tiles(
    distinct_df: DataFrame, threshold: float, tile_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return (hosts, visitors): each distinct vector's codes keyed by its own `tile`, and by each tile it must probe."""
    centres = distinct_df.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_df, tile_values)
    )
    quantised = materialize(
        distinct_df.mapInArrow(
            partial(_quantise_batches, centres=centres), _CODE_SCHEMA
        )
    )
    cell_sizes = quantised.groupBy("dimensions", "cell").agg(count("*").alias("n"))
    cell_sizes = materialize(
        cell_sizes.withColumn("parts", expr(f"ceil(n * dimensions / {tile_values})"))
    )
    join_keys = ["dimensions", "cell"]
    partition_expr = "pmod(xxhash64(node), parts)"
    columns = [
        "node",
        "copies",
        "codes",
        "scale",
        "error",
        "xxhash64(dimensions, cell, part) AS tile",
    ]

    hosts = join_groups(quantised, cell_sizes, join_keys, "node").withColumn(
        "part", expr(partition_expr)
    )
    assign_fn = partial(_assign_candidate_cells, centres=centres, threshold=threshold)
    candidate_cells = quantised.mapInArrow(
        assign_fn, f"{_CODE_SCHEMA}, cells ARRAY<INT>"
    )
    probes = (
        candidate_cells.withColumnRenamed("cell", "home")
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    visitors = (
        join_groups(probes, cell_sizes, join_keys, "node")
        .withColumn("first_part", expr(f"if(cell = home, {partition_expr} + 1, 0)"))
        .filter("first_part < parts")
        .withColumn("part", expr("explode(sequence(first_part, parts - 1))"))
    )
    return hosts.selectExpr(*columns), visitors.selectExpr(*columns)


def _find_matches(
    distinct_df: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Return partial edge counts (`n_links`, to sum per `node`) and `parent` edges that preserve connectivity."""
    hosts, visitors = assign_vectors_to_tiles(distinct_df, threshold, tile_values)
    compare_fn = partial(_compare_quantised, threshold=threshold)
    quantised_matches = materialize(
        map_cogrouped_tiles(hosts, visitors, ["node"], compare_fn, _MATCH_SCHEMA)
    )
    uncertain = quantised_matches.filter("size(doubts) > 0").select(
        "node", "tile", "doubts"
    )
    if uncertain.isEmpty():
        return quantised_matches
    embeddings = distinct_df.selectExpr("vec_id AS node", "copies", "embedding")
    hosts_to_verify = hosts.select("node", "tile").join(
        uncertain.select("tile").distinct(), "tile", "left_semi"
    )
    inputs = hosts_to_verify.join(embeddings, "node"), uncertain.join(
        embeddings, "node"
    )
    verified = map_cogrouped_tiles(
        *inputs,
        ["node"],
        partial(_verify_uncertain_pairs, threshold=threshold),
        _MATCH_SCHEMA,
    )
    return quantised_matches.unionByName(materialize(verified))


def group_similar_vectors(
    df: DataFrame, min_cosine: float = MIN_COSINE, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Link all vectors whose cosine similarity is at least `min_cosine` and find the connected components.

    Returns one row per input row of `vec_id` and `embedding`. `n_links` counts the other vectors linked to it,
    `component_id` is the smallest id in its component, and `kept` indicates whether that id is its own. No link is
    missed, and identical vectors are always linked. Vectors that are null, zero or contain a null or non-finite value
    have no links, and only vectors of the same dimension are compared. Rows with the same id are represented by their
    greatest vector and get the same result. Rows with a null id have no links and are kept. Other columns are
    ignored, and empty input returns an empty result.

    `tile_values` limits memory per task and does not affect the result. If the vectors form no clusters, no tiles
    can be pruned and the number of dot products grows quadratically.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    hash_cols = {"high": xxhash64("embedding"), "low": xxhash64(lit(1), "embedding")}
    vectors = materialize(select_valid_vectors(df).withColumns(hash_cols))
    agg_exprs = [F.min("vec_id").alias("vec_id"), count("*").alias("copies")]
    distinct_df = materialize(
        vectors.groupBy(*hash_cols, "dimensions", "embedding").agg(*agg_exprs)
    )
    matches = _find_matches(distinct_df.drop(*hash_cols), min_cosine, tile_values)

    components = connected_components(
        matches.filter("node != parent").select("node", "parent")
    )
    node_results = (
        distinct_df.selectExpr(*hash_cols, "vec_id AS node", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            *hash_cols,
            "copies",
            "nvl(found, 0) + copies - 1 AS n_links",
            "nvl(component, node) AS component",
        )
    )
    linked_nodes = materialize(node_results.filter("n_links > 0"))
    members = join_groups(
        vectors.select("vec_id", *hash_cols),
        linked_nodes,
        list(hash_cols),
        "vec_id",
        size="copies",
    )
    return (
        df.selectExpr("bigint(vec_id) AS vec_id")
        .join(members, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def drop_similar_vectors(df: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return the rows that `group_similar_vectors` marks as kept, preserving all columns regardless of their names.

    Rows with the same id are kept or dropped together. Rows with a null id or an invalid vector are kept.
    """
    duplicate_ids = materialize(
        group_similar_vectors(df, min_cosine).filter("NOT kept").select("vec_id")
    )
    return df.join(broadcast_if_small(duplicate_ids), "vec_id", "left_anti").to(
        df.schema
    )
