"""Approximate nearest neighbour search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree stores all vectors sorted by hash string, so vectors that share a prefix with a query are contiguous. The
forest is built once: each tree is range-partitioned by hash string into *leaves* of bounded size, and a query is
joined only to the ranges matching its prefix. The descent phase finds the longest prefix matches in every tree, and
their distances determine the prefix length required. The ascent phase then shortens the prefix to that length across
all trees at once, a few bits per round.

The ascent has no fixed candidate limit. It stops once any vector closer than the current k-th neighbour would have
been found with the target probability, so easy datasets are searched quickly and hard ones still get good recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, median, posexplode

from pricelever.functions.numbers import clamp, double
from pricelever.llm import hash_forest
from pricelever.llm.frames import broadcast_if_small
from pricelever.llm.hash_forest import (
    DESCENT_ROWS,
    NEIGHBOUR_SCHEMA,
    HASH_BITS,
    HASHED_SCHEMA,
    MEMBER_SCHEMA,
    PROBE_SCHEMA,
)
from pricelever.llm.vectors import sample_by_id, select_valid_vectors
from pricelever.operators.ordering import top_n_per_key
from pricelever.workspace import materialize

# Approximate number of vector components per leaf and per block of query probes.
TILE_VALUES = 2**19
# The centre and range boundaries are estimated from bounded samples. Oversized ranges span multiple leaves.
CENTRE_SAMPLE = 1_000
SAMPLE_PER_RANGE = 32
MAX_RANGES = 2**14
BITS_PER_ROUND = 7
PROBES_PER_BATCH = 10_000
_PARTITION_COLUMNS = ["dimensions", "range"]


@dataclass(frozen=True)
class LSHForest:
    """An LSH Forest index: materialized leaves, hash function, range boundaries, vector count and min/max radius."""

    leaves: DataFrame
    hashing: partial
    splitters: np.ndarray
    size: int
    inner: float
    outer: float
    tile_values: int


def _pack_by_range(
    df: DataFrame, fields: str, last: str, tile_values: int
) -> DataFrame:
    pack = partial(hash_forest.pack_ranges, last=last, tile_values=tile_values)
    schema = f"dimensions INT, range BIGINT, first BIGINT, last BIGINT, entries ARRAY<STRUCT<{fields}>>"
    return (
        df.repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "string", "vec_id")
        .mapInArrow(pack, schema)
    )


def build_forest(
    vectors: DataFrame, k: int, trees: int, seed: int, tile_values: int
) -> LSHForest:
    """Index all valid vectors for searches of up to `k` neighbours.

    Identical vectors tie in every search, so only the `k` + 1 smallest ids in each group of duplicates are indexed.
    """
    members = materialize(
        top_n_per_key(
            select_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("rank")
    )
    n_vectors, n_values = members.selectExpr(
        "count(*)", "coalesce(sum(dimensions), 1)"
    ).first()
    components = sample_by_id(members, n_vectors, CENTRE_SAMPLE).select(
        posexplode("embedding")
    )
    centre = np.array(
        [
            value
            for _, value in sorted(
                components.groupBy("pos").agg(median("col")).collect()
            )
        ],
        float,
    )
    hash_fn = partial(hash_forest.hash_vectors, centre=centre, trees=trees, seed=seed)
    hashed = materialize(members.mapInArrow(hash_fn, HASHED_SCHEMA))

    n_ranges = min(math.ceil(n_values / tile_values), MAX_RANGES)
    sample = (
        sample_by_id(hashed, n_vectors, SAMPLE_PER_RANGE * n_ranges)
        .select("strings")
        .toArrow()["strings"]
    )
    sorted_hashes = np.sort(
        sample.combine_chunks().flatten().to_numpy().reshape(-1, trees), axis=0
    )
    splitters = sorted_hashes[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE].T
    assign_ranges = partial(hash_forest.place_members, splitters=splitters)
    assigned = hashed.mapInArrow(
        assign_ranges, f"range BIGINT, dimensions INT, {MEMBER_SCHEMA}"
    )
    leaves = materialize(_pack_by_range(assigned, MEMBER_SCHEMA, "string", tile_values))
    radius_bounds = hashed.selectExpr(
        "coalesce(min(radius), 0)", "coalesce(max(radius), 0)"
    ).first()
    return LSHForest(leaves, hash_fn, splitters, n_vectors, *radius_bounds, tile_values)


def visits(forest: LSHForest, queries: DataFrame) -> DataFrame:
    """Return one probe row for each hashed query and each range matching its `depth`-bit prefix."""
    route = partial(
        hash_forest.route_queries, splitters=forest.splitters, at_once=PROBES_PER_BATCH
    )
    return queries.mapInArrow(route, f"range BIGINT, dimensions INT, {PROBE_SCHEMA}")


def _search_forest(
    forest: LSHForest, queries: DataFrame, k: int, reach: int = 0
) -> DataFrame:
    """Return candidate neighbours, as `NEIGHBOUR_SCHEMA` rows, from every leaf that a query probes.

    Probes are broadcast when small enough, which avoids shuffling the leaves.
    """

    def search_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, members, probes in zip(*batch.columns, strict=True):
                leaf = hash_forest.HashedVectors(members.values, dimensions.as_py())
                yield hash_forest.search_leaf(leaf, probes.values, k, reach)

    probe_blocks = _pack_by_range(
        visits(forest, queries), PROBE_SCHEMA, "high", forest.tile_values
    )
    probe_blocks = materialize(
        probe_blocks.toDF(*_PARTITION_COLUMNS, "low", "high", "visitors")
    )
    estimated_size = probe_blocks.selectExpr(
        "coalesce(sum(size(visitors) * (1 + dimensions DIV 8)), 0)"
    ).first()[0]
    joined = forest.leaves.join(
        broadcast_if_small(probe_blocks, estimated_size), _PARTITION_COLUMNS
    )
    joined = joined if reach else joined.filter("low <= last AND high >= first")
    return joined.select("dimensions", "entries", "visitors").mapInArrow(
        search_leaves, NEIGHBOUR_SCHEMA
    )


def _prefix_length_for_recall(forest: LSHForest, recall: float) -> str:
    """Build a SQL expression for the longest prefix length that achieves the target recall.

    A query at `radius` shares a prefix of this length with any indexed vector within distance `bound`, with
    probability at least `recall`.
    """
    squared_diff = "(radius * radius - bound * bound)"
    worst_radius = clamp(
        f"sqrt(greatest({squared_diff}, 0D))",
        double(forest.inner),
        double(forest.outer),
    )
    cosine = f"nanvl(nvl(try_divide({squared_diff} + pow({worst_radius}, 2), 2 * radius * {worst_radius}), -1D), -1D)"
    bit_collision_prob = clamp(
        f"1 - acos({clamp(cosine, '-1D', '1D')}) / pi()", "1e-300", "1 - 1e-12"
    )
    per_tree_recall = max(1 - (1 - recall) ** (1 / len(forest.splitters)), 1e-100)
    return f"int(least(floor({double(math.log(per_tree_recall))} / ln({bit_collision_prob})), {HASH_BITS}))"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 6,
    seed: int = 0,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the Euclidean distance. Both inputs need `vec_id` and `embedding`; other columns are ignored. Each true
    neighbour is found with probability at least `recall`, and a recall of 1 makes the search exact. Ties go to the
    smaller id, and a query's own id is excluded. Each tree stores a copy of the vectors, and more trees let a query
    stop at a longer prefix. On unclustered data that prefix is short, so a query scans most of the vectors.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite value. Rows
    are deduplicated by id, keeping the vector that sorts last. Only vectors of the same dimension are compared. If
    either input is empty, so is the result.
    """
    forest = build_forest(vectors, k, trees, seed, tile_values)
    hashed = materialize(
        select_valid_vectors(queries).mapInArrow(forest.hashing, HASHED_SCHEMA)
    )
    active_queries = hashed.withColumns(
        {"depth": lit(HASH_BITS), "bound": lit(math.inf)}
    )
    candidates = _search_forest(forest, active_queries, k, max(k, DESCENT_ROWS))
    finished = []
    # With uniformly distributed hashes, prefixes this long or longer match no more rows than the descent scanned.
    round_depth = (forest.size // (2 * DESCENT_ROWS)).bit_length()
    while True:
        top_k = top_n_per_key(
            candidates.distinct(), ["query_id"], ["score", "vec_id"], k
        ).groupBy(col("query_id").alias("asked"))
        nearest = top_k.agg(
            expr("sort_array(collect_list(struct(score, vec_id))) AS nearest")
        )
        state = materialize(
            active_queries.join(nearest, col("vec_id") == col("asked"), "left")
            .withColumn(
                "bound", expr(f"coalesce(get(nearest, {k - 1}).score, double('inf'))")
            )
            .withColumn("needed", expr(_prefix_length_for_recall(forest, recall)))
        )
        finished.append(state.filter("depth <= needed"))
        if not (unfinished := state.filter("depth > needed")).count():
            break
        round_depth -= BITS_PER_ROUND
        active_queries = unfinished.select(
            *hashed.columns,
            "bound",
            greatest("needed", lit(round_depth)).alias("depth"),
        )
        previous_candidates = unfinished.selectExpr(
            "vec_id AS query_id", "inline(nearest)"
        )
        candidates = _search_forest(forest, active_queries, k).unionByName(
            previous_candidates
        )

    ranked = reduce(DataFrame.unionByName, finished).selectExpr(
        "vec_id AS query_id", "posexplode(nearest)"
    )
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
