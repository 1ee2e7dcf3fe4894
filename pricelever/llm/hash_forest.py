"""Executor-side steps of an LSH forest: hashing, routing, packing and leaf search."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pricelever.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from pricelever.llm.vectors import to_matrix, by_dimensions

HASH_BITS = 64
QUERIES_PER_BLOCK = 32
# Members scored on each side of the query's sort position during descent. These have the longest matching prefixes.
DESCENT_ROWS = 64
HASHED_SCHEMA = (
    "vec_id BIGINT, dimensions INT, vector BINARY, radius DOUBLE, strings ARRAY<BIGINT>"
)
MEMBER_SCHEMA = "vec_id BIGINT, vector BINARY, string BIGINT"
PROBE_SCHEMA = f"{MEMBER_SCHEMA}, high BIGINT, bound DOUBLE"
NEIGHBOUR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def hash_vectors(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray, trees: int, seed: int
) -> Iterator:
    """Yield `HASHED_SCHEMA` batches with one 64-bit hash per vector and tree.

    Each bit records which side of a random hyperplane through `centre` the vector lies on.
    """
    for batch in itertools.chain.from_iterable(map(by_dimensions, batches)):
        dim = batch["dimensions"][0].as_py()
        components = batch["embedding"].flatten().to_numpy()
        planes = np.random.default_rng(seed).standard_normal((dim, trees * HASH_BITS))
        with np.errstate(all="ignore"):
            centred = to_matrix(batch["embedding"]) - np.pad(centre, (0, dim))[:dim]
            hashes, radii = np.packbits(centred @ planes > 0).view(
                ">i8"
            ), np.linalg.norm(centred, axis=1)
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "dimensions": batch["dimensions"],
                "vector": to_binary_array(
                    components.view(np.uint8), row_offsets * dim * components.itemsize
                ),
                "radius": radii,
                "strings": to_list_array(hashes.astype(np.int64), row_offsets * trees),
            }
        )


def _iter_tree_batches(
    batches: Iterable[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[tuple]:
    """Yield (batch, hashes, range boundaries, first range ID) for each batch and tree."""
    for batch in batches:
        hashes = (
            batch["strings"].flatten().to_numpy().reshape(len(batch), len(splitters))
        )
        for tree, boundaries in enumerate(splitters):
            yield batch, hashes[:, tree].copy(), boundaries, tree * (
                len(boundaries) + 1
            )


def _build_range_batch(
    batch: pa.RecordBatch, range_ids: np.ndarray, **cols: np.ndarray | pa.Array
) -> pa.RecordBatch:
    base_cols = {name: batch[name] for name in ("dimensions", "vec_id", "vector")}
    return pa.record_batch({"range": range_ids} | base_cols | cols)


def place_members(
    batches: Iterable[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each hashed vector to a `range` in every tree. Hashes that span several ranges are salted across them."""
    for batch, hashes, boundaries, first_range in _iter_tree_batches(
        batches, splitters
    ):
        low = np.searchsorted(boundaries, hashes)
        high = np.searchsorted(boundaries, hashes, "right")
        salt = mix64(batch["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
        yield _build_range_batch(
            batch, first_range + low + salt % (high - low + 1), string=hashes
        )


def route_queries(
    batches: Iterable[pa.RecordBatch], splitters: np.ndarray, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Route each query to every `range` overlapping its `depth`-bit hash prefix, which spans `string` to `high`."""
    suffix_masks = np.array(
        [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
    )
    for batch, hashes, boundaries, first_range in _iter_tree_batches(
        batches, splitters
    ):
        # Flip the sign bit so that unsigned hashes sort in the same order as signed ones.
        flipped, masks = (
            hashes.view(np.uint64) ^ 2**63,
            suffix_masks[batch["depth"].to_numpy()],
        )
        low, high = (
            (end ^ 2**63).view(np.int64) for end in (flipped & ~masks, flipped | masks)
        )
        starts = np.searchsorted(boundaries, low)
        counts = np.searchsorted(boundaries, high, "right") - starts + 1
        for start, end in itertools.pairwise(
            run_offsets(np.cumsum(counts) // at_once).tolist()
        ):
            rows = start + owners(sizes_to_offsets(counts[start:end]))
            probes = batch.take(rows)
            range_ids = first_range + concat_ranges(
                starts[start:end], counts[start:end]
            )
            yield _build_range_batch(
                probes,
                range_ids,
                string=low[rows],
                high=high[rows],
                bound=probes["bound"],
            )


def pack_ranges(
    batches: Iterable[pa.RecordBatch], last: str, tile_values: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by `dimensions`, `range` and `string` into tiles of at most `tile_values` vector components."""

    def split_by_range() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            dims = batch["dimensions"].to_numpy()
            range_ids = batch["range"].to_numpy()
            for start, end in itertools.pairwise(
                np.union1d(run_offsets(dims), run_offsets(range_ids)).tolist()
            ):
                yield (dims[start], range_ids[start]), batch[start:end]

    def pack_tile(rows: pa.RecordBatch) -> pa.RecordBatch:
        range_key = {"dimensions": rows["dimensions"][:1], "range": rows["range"][:1]}
        entries = to_list_array(
            rows.drop_columns(list(range_key)).to_struct_array(),
            np.array([0, len(rows)]),
        )
        hash_bounds = {
            "first": rows["string"][:1],
            "last": rows[last].to_numpy().max(keepdims=True),
        }
        return pa.record_batch(range_key | hash_bounds | {"entries": entries})

    for (dim, _), chunks in itertools.groupby(split_by_range(), lambda item: item[0]):
        tile_rows, buffer = max(tile_values // int(dim), 1), []
        for _, chunk in chunks:
            buffer.append(chunk)
            if sum(map(len, buffer)) >= tile_rows:
                rows = pa.concat_batches(buffer)
                yield from (
                    pack_tile(rows[end - tile_rows : end])
                    for end in range(tile_rows, len(rows) + 1, tile_rows)
                )
                buffer = [rows[len(rows) - len(rows) % tile_rows :]]
        if sum(map(len, buffer)):
            yield pack_tile(pa.concat_batches(buffer))


class HashedVectors:
    """The members of a leaf or the queries of a block, sorted by hash (`strings`)."""

    def __init__(self, entries: pa.StructArray, dim: int):
        self.ids = entries.field("vec_id").to_numpy()
        self.strings = entries.field("string").to_numpy()
        vector_bytes = flatten_bytes(entries.field("vector"))[0].reshape(
            len(entries), -1
        )
        self.vectors = vector_bytes.view(f"f{vector_bytes.shape[1] // dim}").astype(
            np.float64
        )


def _approx_squared_distances(
    queries: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise squared distances with one matrix product, plus a rounding error bound per query."""
    queries = queries - members[0]
    members = members - members[0]
    query_sq = np.square(queries).sum(axis=1)
    member_sq = np.square(members).sum(axis=1)
    return query_sq[:, None] + member_sq - 2 * queries @ members.T, 1e-10 * (
        query_sq + member_sq.max()
    )


def search_leaf(
    leaf: HashedVectors, probes: pa.StructArray, k: int, margin: int
) -> pa.RecordBatch:
    """Find each probe's `k` nearest neighbours within its distance bound.

    Candidates are the leaf members that match the probe's hash prefix, plus `margin` members on each side.
    """
    queries = HashedVectors(probes, leaf.vectors.shape[1])
    bounds = probes.field("bound").to_numpy()
    starts = np.maximum(np.searchsorted(leaf.strings, queries.strings) - margin, 0)
    ends = np.minimum(
        np.searchsorted(leaf.strings, probes.field("high").to_numpy(), "right")
        + margin,
        len(leaf.ids),
    )
    results = [(leaf.ids[:0], leaf.ids[:0], np.empty(0))]
    for rows in map(
        list, itertools.batched(np.flatnonzero(ends > starts), QUERIES_PER_BLOCK)
    ):
        offset = starts[rows].min()
        with np.errstate(all="ignore"):
            estimates = _approx_squared_distances(
                queries.vectors[rows], leaf.vectors[offset : ends[rows].max()]
            )
            for row, sq_distances, tolerance in zip(rows, *estimates, strict=True):
                sq_distances = sq_distances[starts[row] - offset : ends[row] - offset]
                # Allow k + 1 candidates, since one may be the query itself.
                limit = min(
                    bounds[row] ** 2,
                    (
                        np.partition(sq_distances, k)[k]
                        if len(sq_distances) > k
                        else np.inf
                    ),
                )
                candidates = starts[row] + np.flatnonzero(
                    ~(sq_distances > limit + 2 * tolerance)
                )
                candidates = candidates[leaf.ids[candidates] != queries.ids[row]]
                distances = np.sqrt(
                    np.square(leaf.vectors[candidates] - queries.vectors[row]).sum(
                        axis=1
                    )
                )
                top_k = np.lexsort((leaf.ids[candidates], distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), queries.ids[row]),
                        leaf.ids[candidates[top_k]],
                        distances[top_k],
                    )
                )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )
