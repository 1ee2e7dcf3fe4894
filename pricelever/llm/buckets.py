"""Exact pairwise comparison within hash buckets of any size."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from pricelever.llm.arrays import concat_ranges, run_offsets, rebatch_by_key
from pricelever.llm.frames import broadcast_if_small, map_batches
from pricelever.workspace import materialize

PAIRS_PER_BATCH = 2**16


def assign_tiles(
    members_df: DataFrame, slice_rows: int, joined: str = "false"
) -> DataFrame:
    """Replicate rows (`bucket`, `node`, ...) into bounded-size tiles so that every pair in a bucket shares a `tile`.

    A bucket of up to `slice_rows` rows is a single tile. Larger buckets are hash-partitioned into slices, and each
    pair of slices forms a tile. `joined` is a SQL predicate for bucket members already known to be connected. These
    go into separate slices that are not paired with each other, so a bucket of near-duplicates takes linear work.

    Each slice appears in several tiles. Its rows have `side` 0 in one of them. In the others they share a positive
    `side`, which indicates that they do not need to be compared with each other again.
    """
    sizes_df = members_df.groupBy("bucket").agg(
        count("*").alias("n"), count_if(expr(joined)).alias("n_joined")
    )
    oversized_df = sizes_df.filter(f"n > {slice_rows}").selectExpr(
        "bucket",
        f"ceil((n - n_joined) / {slice_rows}) AS open_slices",
        f"ceil(n_joined / {slice_rows}) AS joined_slices",
    )
    slice_expr = f"if({joined}, open_slices + pmod(xxhash64(node), joined_slices), pmod(xxhash64(node), open_slices))"
    paired_slices_expr = f"""CASE WHEN open_slices IS NULL THEN array(0L)
        WHEN NOT ({joined}) THEN array_remove(sequence(0, open_slices + joined_slices - 1), slice)
        WHEN open_slices > 0 THEN sequence(0, open_slices - 1) END"""
    return (
        members_df.join(broadcast_if_small(materialize(oversized_df)), "bucket", "left")
        .withColumn("slice", expr(slice_expr))
        .selectExpr("*", f"posexplode({paired_slices_expr}) AS (turn, partner)")
        .selectExpr(
            *members_df.columns,
            "xxhash64(bucket, least(slice, partner), greatest(slice, partner)) AS tile",
            "if(turn = 0, 0, slice + 1) AS side",
        )
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    at_once: int,
) -> DataFrame:
    """Apply `func` to batches of about `at_once` rows sorted by the integer column `key`, never splitting a group.

    Groups must be of bounded size. Unlike a grouped map, this avoids one Python call per group.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_key(batches, key, at_once))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def map_cogrouped_tiles(
    build_df: DataFrame,
    probe_df: DataFrame,
    sort_cols: list[str],
    func: Callable[
        [pa.RecordBatch, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Apply `func` to each integer `tile`'s build rows and a stream of its probe rows, both sorted by `sort_cols`.

    Only the build side is held in memory, so the probe side can be any size. Tiles without build rows are skipped.
    """

    def split_by_tile_and_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            probe_flags = batch["visiting"].to_numpy()
            for start, end in itertools.pairwise(
                np.union1d(run_offsets(tiles), run_offsets(probe_flags)).tolist()
            ):
                yield tiles[start], probe_flags[start], batch[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(
            split_by_tile_and_side(batches), itemgetter(0)
        ):
            build_batches, probe_batches = [], ()
            for _, is_probe, part in parts:
                if is_probe:
                    probe_batches = itertools.chain([part], map(itemgetter(2), parts))
                    break
                build_batches.append(part)
            if build_batches:
                yield from func(pa.concat_batches(build_batches), probe_batches)

    tagged_dfs = [
        df.withColumn("visiting", lit(is_probe))
        for is_probe, df in enumerate((build_df, probe_df))
    ]
    # A tile's cost is not proportional to its size, so fix the partition count to prevent AQE from coalescing.
    num_partitions = int(build_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1], allowMissingColumns=True)
        .repartition(num_partitions, "tile")
    )
    return partitioned_df.sortWithinPartitions(
        "tile", "visiting", *sort_cols
    ).mapInArrow(process_partition, schema)


def find_pairs_within_groups(
    groups: np.ndarray, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a 2 x N array of the within-group index pairs that satisfy `predicate`. `groups` must be sorted."""
    offsets = run_offsets(groups)
    successor_counts = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(groups)) - 1
    )
    pairs = [np.empty((2, 0), np.int64)]
    active_rows = np.flatnonzero(successor_counts)
    gap = 0
    while len(active_rows):
        step = max(PAIRS_PER_BATCH // len(active_rows), 1)
        counts = np.minimum(successor_counts[active_rows] - gap, step)
        left = np.repeat(active_rows, counts)
        right = concat_ranges(active_rows + gap + 1, counts)
        matches, gap = predicate(left, right), gap + step
        pairs.append(np.stack([left[matches], right[matches]]))
        active_rows = active_rows[successor_counts[active_rows] > gap]
    return np.concatenate(pairs, axis=1)
