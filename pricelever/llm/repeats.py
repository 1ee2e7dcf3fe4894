"""Exact substring deduplication: remove every long byte string that has occurred earlier in the corpus.

A *window* is a substring of the minimum length. The corpus is too large for one suffix array, so windows are
sharded by their *anchor* (minimizer), the smallest hash of a shorter substring, which is the same for equal windows.
Adjacent windows usually share an anchor and are shuffled together as a *segment*. Each shard's Burrows-Wheeler
transform identifies which of its windows are first occurrences; all its other windows are duplicates.

Hashes are only used for partitioning. Windows are compared for equality on their bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    zip_with,
)

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    mix64,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from pricelever.llm.buckets import map_groups
from pricelever.llm.burrows_wheeler import find_first_occurrences
from pricelever.llm.frames import (
    bind_once,
    blockwise_udf,
    broadcast_if_small,
    join_groups,
    deduplicate_by_id,
    positions,
    text_or_empty,
)
from pricelever.workspace import materialize

MIN_LENGTH = 100
# Anchor lengths as fractions of the window length. A skewed anchor's windows are re-keyed using the next ratio.
ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 1.0)
MAX_SEGMENTS_PER_ANCHOR = 512
SEGMENTS_PER_SHARD = 1200
# Periodic text, whose windows all share one anchor, is split into segments of about this many windows.
PERIODIC_STRIDE = 256


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each offset using prefix doubling. The high bits are the best distributed."""
    hashed_length = min(length, 8)
    hashes = sliding_uint64(
        np.concatenate([data, np.zeros(8 - hashed_length, np.uint8)])
    )
    hashes >>= 8 * (8 - hashed_length)
    hashes *= GOLDEN_RATIO_64
    while step := min(hashed_length, length - hashed_length):
        combined = hashes[:-step] >> (17 + hashed_length % 23)
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_RATIO_64
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _segment_block(texts: pa.Array, length: int, anchor_length: int) -> pa.Array:
    """Split each text into segments with an `anchor`, the `start` of the first window, and a count of `windows`."""
    data, offsets = flatten_bytes(texts)
    hashes = _substring_hashes(data, anchor_length)
    # Pack each hash's high bits above its offset, and view the result as a positive double, which compares fastest.
    sort_keys = hashes >> 35
    sort_keys <<= 32
    sort_keys |= np.arange(2**61, 2**61 + len(hashes), dtype=np.uint64)
    minimizers = _sliding_minima(
        sort_keys.view(np.float64), length - anchor_length + 1
    ).view(np.int64)

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_offsets(minimizers), offsets, window_ends]))
    row = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    is_run = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < window_ends[row])
    run_starts = bounds[:-1][is_run]
    row = row[is_run]
    sizes = np.diff(bounds)[is_run]
    anchors = mix64(hashes[minimizers[run_starts] % 2**32])
    starts = run_starts - offsets[row]
    # Merge runs with the same anchor only from the third on: two segments are enough to detect that it repeats.
    same_as_previous = (
        (np.diff(anchors) == 0)
        & (np.diff(row) == 0)
        & (np.diff(starts // PERIODIC_STRIDE) == 0)
    )
    is_segment_start = np.ones(len(run_starts), bool)
    is_segment_start[2:] = ~(same_as_previous[1:] & same_as_previous[:-1])
    segments = to_struct_array(
        anchor=anchors[is_segment_start].view(np.int64),
        start=starts[is_segment_start].astype(np.int32),
        windows=np.add.reduceat(sizes, np.flatnonzero(is_segment_start)).astype(
            np.int32
        ),
    )
    return to_list_array(
        segments, np.searchsorted(row[is_segment_start], np.arange(len(offsets)))
    )


def _segment_text(text: Column, length: int, anchor_ratio: float) -> Column:
    segment_fn = partial(
        _segment_block,
        length=length,
        anchor_length=max(round(anchor_ratio * length), 1),
    )
    return blockwise_udf(
        segment_fn,
        text.cast("string"),
        "ARRAY<STRUCT<anchor: BIGINT, start: INT, windows: INT>>",
    )


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's `segments` whose anchor repeats in the corpus. Only these can contain duplicates."""
    # Segmenting the texts twice uses less disk than materialising all their segments.
    segments = texts.select(
        "doc_id", inline(_segment_text(col("text"), length, ANCHOR_LENGTH_RATIOS[0]))
    )
    repeated_anchors = materialize(
        segments.groupBy("anchor").count().filter("count > 1")
    )
    candidates = join_groups(
        segments, repeated_anchors, ["anchor"], "doc_id, start", size="count"
    )
    return candidates.groupBy("doc_id").agg(
        expr("collect_list(struct(anchor, start, windows)) AS segments")
    )


def _deduplicate_segments(sources: DataFrame, length: int) -> DataFrame:
    """Extract the `segments` from each `content` (at offset `start` in `doc_id`) and keep the earliest copy of each.

    A later copy of a whole segment contains no first occurrence, so duplicates are dropped before they are shuffled.
    """

    def extract_segments(content: Column) -> Column:
        return transform(
            "segments",
            lambda segment: struct(
                segment["anchor"].alias("anchor"),
                (col("start") + segment["start"]).alias("start"),
                substring(
                    content, segment["start"] + 1, segment["windows"] + (length - 1)
                ).alias("content"),
            ),
        )

    # Adjacent segments overlap and compress well. Materialising them frees the shuffled texts before the next shuffle.
    extracted = materialize(
        sources.select("doc_id", inline(bind_once(col("content"), extract_segments)))
    )
    earliest = extracted.groupBy("anchor", "content").agg(
        expr("min(struct(doc_id, start)) AS place")
    )
    return materialize(earliest.select("anchor", "content", "place.*"))


def _split_skewed_anchors(
    segments: DataFrame, length: int, max_per_anchor: int
) -> DataFrame:
    """Re-key skewed anchors' windows by longer anchors. The last is the whole window, whose copies are deduplicated."""
    balanced_dfs = []
    for ratio in ANCHOR_LENGTH_RATIOS[1:]:
        hot_keys = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(f"count > {max_per_anchor}")
            .select("anchor")
        )
        if not (n_hot_keys := hot_keys.count()):
            break
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        balanced_dfs.append(segments.join(hot_keys, "anchor", "left_anti"))
        skewed = segments.join(hot_keys, "anchor", "left_semi")
        segments = _deduplicate_segments(
            skewed.withColumn("segments", _segment_text(col("content"), length, ratio)),
            length,
        )
    return reduce(DataFrame.unionByName, balanced_dfs, segments)


def _find_first_occurrence_runs(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of consecutive first-occurrence windows in a shard of segments."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text, offsets = flatten_bytes(shard["content"])
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    first_offsets = find_first_occurrences(text, is_window_start, length)
    run_bounds = run_offsets(first_offsets - np.arange(len(first_offsets)))
    starts = first_offsets[run_bounds[:-1]]
    row = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(row),
            "start": (shard["start"].to_numpy()[row] + starts - offsets[row]).astype(
                np.int32
            ),
            "windows": np.diff(run_bounds).astype(np.int32),
        }
    )


def _compute_removed_spans(boundaries: Column, length: int) -> Column:
    """Return the maximal byte ranges covered by duplicate windows.

    `boundaries` holds the sorted starts and ends of the candidate runs and of the first-occurrence runs inside
    them. Taken in pairs, they delimit the candidate windows that are not first occurrences.
    """

    def to_byte_spans(bounds: Column) -> Column:
        non_empty = F.filter(
            positions((size(bounds) / 2).cast("int")),
            lambda n: bounds[2 * n - 2] < bounds[2 * n - 1],
        )
        return transform(
            non_empty,
            lambda n: struct(
                bounds[2 * n - 2].alias("start"),
                (bounds[2 * n - 1] + (length - 1)).alias("end"),
            ),
        )

    def merge_spans(spans: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
        )
        last_spans = F.filter(
            spans,
            lambda span, i: (i == size(spans) - 1)
            | (span["end"] < get(spans, i + 1)["start"]),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return bind_once(bind_once(boundaries, to_byte_spans), merge_spans)


def _remove_spans(content: Column) -> Column:
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), F.length(content))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_length` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, including overlaps.
    Substrings never span documents and are matched against the original input. The result has `doc_id`, `n_bytes`,
    `spans` (the maximal removed ranges, zero-based and end-exclusive) and `kept` (the remaining bytes, which may
    contain partial characters).

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the greatest text. Rows with a
    null id cannot be ordered and are returned with nothing removed. Other columns are ignored, and empty input
    returns an empty result. `max_per_anchor` limits the shard size and does not affect the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    docs = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = deduplicate_by_id(docs)
    content = col("text").cast("binary")
    candidates = materialize(_find_candidate_segments(texts, min_length))

    sources = texts.join(candidates, "doc_id").withColumns(
        {"content": content, "start": lit(0)}
    )
    segments = _split_skewed_anchors(
        _deduplicate_segments(sources, min_length), min_length, max_per_anchor
    )
    search_fn = partial(_find_first_occurrence_runs, length=min_length)
    first_runs = map_groups(
        segments,
        "anchor",
        search_fn,
        "doc_id BIGINT, start INT, windows INT",
        SEGMENTS_PER_SHARD,
    )

    runs = (
        candidates.selectExpr("doc_id", "inline(segments)")
        .drop("anchor")
        .unionByName(first_runs)
    )
    boundaries = expr(
        "sort_array(flatten(collect_list(array(start, start + windows))))"
    )
    doc_boundaries = runs.groupBy("doc_id").agg(boundaries.alias("edges"))
    removed_spans = materialize(
        doc_boundaries.select(
            "doc_id", _compute_removed_spans(col("edges"), min_length).alias("spans")
        )
    )
    return (
        texts.join(removed_spans, "doc_id", "left")
        .unionByName(docs.filter("doc_id IS NULL"), allowMissingColumns=True)
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            "spans",
            bind_once(content, _remove_spans).alias("kept"),
        )
    )
