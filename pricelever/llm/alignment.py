"""Align the tokens of two tokenizers, A and B, and count token id co-occurrences across the corpus.

A *shared boundary* (or cut) is a byte offset at which a token ends in both encodings. Each text is split recursively
at a shared boundary near its midpoint, found by binary search. A segment with no internal shared boundary is a
*group*, and each of its A tokens is *linked* to each of its B tokens. The recursion is breadth-first and vectorized
over all segments in a block of texts.
"""

import itertools
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
    try_validate_utf8,
)

from pricelever.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_sums,
    to_list_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from pricelever.llm.encoders import CachedEncoders, TokenBatch
from pricelever.llm.frames import blockwise_udf
from pricelever.sources.tables import write_table
from pricelever.workspace import materialize

# Each id pair is packed into one integer, with the B id in the low bits.
ID_BITS = 20
MAX_BROADCAST_PAIRS = 1_000_000
STRETCH_BYTES, TOKENS_AT_ONCE = 2**18, 2**17
ALIGNMENT_TYPE = "a_ids ARRAY<INT>, b_ids ARRAY<INT>, a_sizes ARRAY<INT>, b_sizes ARRAY<INT>, n_bytes ARRAY<INT>"
SUMMARY_TYPE = """n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, pairs ARRAY<BIGINT>,
    pair_links ARRAY<BIGINT>"""
SPANS_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, a_ids: ARRAY<INT>, b_ids: ARRAY<INT>>>"
)
_SEPARATORS = (",", "|", ";", "")


def _find_central_boundaries(
    a: TokenBatch, b: TokenBatch, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices at the most central shared boundary of each A segment, or 0 if it has none.

    A's token boundaries are probed from the midpoint outwards, doubling the number of probes in each iteration, and
    looked up in B's boundaries by binary search.
    """
    a_indices, b_indices = np.zeros((2, len(low)), np.int64)
    pending, n_probed = np.arange(len(low)), 0
    while len(pending):
        steps = np.arange(n_probed, 2 * n_probed + 1)[:, None]
        probes = np.clip(
            (low + high) // 2 + np.where(steps % 2, steps + 1, -steps) // 2,
            low + 1,
            high - 1,
        ).ravel()
        ends = a.bounds.take(probes)
        b_positions = np.searchsorted(b.bounds, ends)
        nearest = (
            np.where(
                b.bounds.take(b_positions) == ends, np.arange(len(ends)), len(ends)
            )
            .reshape(n_probed + 1, -1)
            .min(0)
        )
        found = np.flatnonzero(nearest < len(ends))
        a_indices[pending[found]], b_indices[pending[found]] = (
            probes[nearest[found]],
            b_positions[nearest[found]],
        )
        n_probed = 2 * n_probed + 1
        remaining = np.flatnonzero((nearest == len(ends)) & (high - low - 1 > n_probed))
        pending = pending[remaining]
        low = low[remaining]
        high = high[remaining]
    return a_indices, b_indices


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group offsets into A's tokens and into B's tokens."""
    cuts_a = np.zeros(len(a.bounds), bool)
    cuts_b = np.zeros(len(b.bounds), bool)
    cuts_a[a.offsets] = cuts_b[b.offsets] = True
    starts, ends = np.stack([a.offsets[:-1], b.offsets[:-1]]), np.stack(
        [a.offsets[1:], b.offsets[1:]]
    )
    while len(splittable := np.flatnonzero((ends - starts).min(axis=0) > 1)):
        starts, ends = starts.take(splittable, axis=1), ends.take(splittable, axis=1)
        split_points = np.stack(_find_central_boundaries(a, b, starts[0], ends[0]))
        found = np.flatnonzero(split_points[0])
        starts, split_points, ends = (
            bounds.take(found, axis=1) for bounds in (starts, split_points, ends)
        )
        cuts_a[split_points[0]] = cuts_b[split_points[1]] = True
        starts, ends = np.hstack([starts, split_points]), np.hstack(
            [split_points, ends]
        )
    return np.flatnonzero(cuts_a), np.flatnonzero(cuts_b)


def _align_block(texts: pa.Array, encoders: CachedEncoders) -> pa.Array:
    a, b = encoders.tokenize(texts)
    cuts_a, cuts_b = find_shared_boundaries(a, b)
    group_offsets = np.searchsorted(cuts_a, a.offsets)
    cuts_by_field = {
        "a_sizes": cuts_a,
        "b_sizes": cuts_b,
        "n_bytes": a.bounds.take(cuts_a),
    }
    return to_struct_array(
        a_ids=to_list_array(a.ids, a.offsets),
        b_ids=to_list_array(b.ids, b.offsets),
        **{
            name: to_list_array(np.diff(cuts).astype(np.int32), group_offsets)
            for name, cuts in cuts_by_field.items()
        },
    )


def _align_long_text(text: pa.Scalar, encoders: CachedEncoders) -> pa.Array:
    """Align a long text in chunks split at word breaks, which are known shared boundaries before tokenization."""
    chunks = encoders.stretches(text.as_buffer().to_pybytes(), STRETCH_BYTES)
    parts = pa.concat_arrays(
        [_align_block(pa.array([chunk]), encoders) for chunk in chunks]
    )
    is_lossless = parts.field("a_ids").value_lengths().to_numpy().all()
    merged = {field.name: parts.field(field.name).flatten() for field in parts.type}
    return to_struct_array(
        **{
            name: to_list_array(values, np.array([0, len(values) * is_lossless]))
            for name, values in merged.items()
        }
    )


def align(text: Column, tokenizer_a: bytes, tokenizer_b: bytes) -> Column:
    """Return an `ALIGNMENT_TYPE` struct with both encodings of the text and each group's token and byte counts.

    The whole text is encoded with a space prepended. Load the tokenizers with `encoders.read_tokenizer`. No special
    tokens are added, and special-token strings in the input are treated as plain text. All arrays are empty if the
    text is null, empty or invalid UTF-8, or does not round-trip byte for byte through both tokenizers. Long texts
    are processed in chunks split at spaces. Combined with `summarize`, a task needs about 30 times the size of such
    a text in memory, mostly for the results.
    """
    tokenizer_broadcast = SparkSession.active().sparkContext.broadcast(
        {"definitions": (tokenizer_a, tokenizer_b)}
    )

    def align_block(texts: pa.Array) -> pa.Array:
        # Cache the encoders in the broadcast value, which a worker reuses across tasks and releases with the query.
        if "lexicon" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["lexicon"] = CachedEncoders(
                tokenizer_broadcast.value["definitions"]
            )
        encoders = tokenizer_broadcast.value["lexicon"]
        # A long text is always the last row of its block.
        if texts[-1].as_buffer().size <= STRETCH_BYTES:
            return _align_block(texts, encoders)
        return pa.concat_arrays(
            [_align_block(texts[:-1], encoders), _align_long_text(texts[-1], encoders)]
        )

    return blockwise_udf(
        align_block, try_validate_utf8(text), ALIGNMENT_TYPE, STRETCH_BYTES
    )


def spans(alignment: Column) -> Column:
    """Convert the output of `align` to a `SPANS_TYPE` array with the byte range and token ids of each group.

    `start` and the exclusive `end` are UTF-8 byte offsets into the original text, so the prepended space has zero
    width. The ranges are contiguous and cover the text. The array is empty for a text without tokens.
    """

    @arrow_udf(SPANS_TYPE)
    def build_spans(alignments: pa.Array) -> pa.Array:
        flat = {
            field.name: alignments.field(field.name).flatten().to_numpy()
            for field in alignments.type
        }
        group_offsets = sizes_to_offsets(
            alignments.field("n_bytes").value_lengths().to_numpy()
        )
        bounds = sizes_to_offsets(flat["n_bytes"])
        text_starts = bounds.take(group_offsets).take(owners(group_offsets)) + 1
        ids = {
            f"{side}_ids": to_list_array(
                flat[f"{side}_ids"], sizes_to_offsets(flat[f"{side}_sizes"])
            )
            for side in "ab"
        }
        return to_list_array(
            to_struct_array(
                start=np.maximum(bounds[:-1] - text_starts, 0),
                end=bounds[1:] - text_starts,
                **ids,
            ),
            group_offsets,
        )

    return build_spans(alignment)


def _build_id_strings(count: int) -> pa.Array:
    """Build a lookup table of strings that combine each id below `count` with each separator."""
    token_ids, separators = np.divmod(
        np.arange(count * len(_SEPARATORS)), len(_SEPARATORS)
    )
    return pc.binary_join_element_wise(
        pa.array(token_ids).cast(pa.string()),
        pa.array(_SEPARATORS).take(separators),
        "",
    )


def _format_groups(
    ids: list[np.ndarray],
    cuts: list[np.ndarray],
    groups: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Format the groups of each text as `a1,a2|b1;a3|b2,b3`."""
    (a_ids, b_ids), (cuts_a, cuts_b) = ids, cuts
    merged_ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    merged_ids[concat_ranges(cuts_a[:-1] + cuts_b[:-1], np.diff(cuts_a))] = a_ids
    merged_ids[concat_ranges(cuts_a[1:] + cuts_b[:-1], np.diff(cuts_b))] = b_ids
    separators = np.zeros(len(merged_ids) + 1, np.int8)
    ends = cuts_a + cuts_b
    for positions, separator in (
        (cuts_a[1:] + cuts_b[:-1], "|"),
        (ends, ";"),
        (ends[groups], ""),
    ):
        separators[positions] = _SEPARATORS.index(separator)
    data, offsets = flatten_bytes(
        id_strings.take(merged_ids * len(_SEPARATORS) + separators[1:])
    )
    return to_binary_array(data, offsets[ends[groups]]).view(pa.string())


def _count_ids_per_group(
    ids: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and occurrence count for each distinct id in each group."""
    keys = np.sort((owners(cuts) << ID_BITS) | ids)
    runs = run_offsets(keys)
    keys = keys.take(runs[:-1])
    return keys >> ID_BITS, keys & (2**ID_BITS - 1), np.diff(runs)


def _count_id_pairs(
    ids: list[np.ndarray], cuts: list[np.ndarray], groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct id pairs, their link counts and the per-text offsets.

    Only distinct ids are paired, so long repetitive groups stay cheap.
    """
    (group_a, a_ids, a_counts), (group_b, b_ids, b_counts) = map(
        _count_ids_per_group, ids, cuts
    )
    b_offsets = run_offsets(group_b)
    fanout = np.diff(b_offsets).take(group_a)
    b_indices = concat_ranges(b_offsets.take(group_a), fanout)
    keys = np.repeat(
        (owners(groups).take(group_a) << ID_BITS | a_ids) << ID_BITS, fanout
    ) | b_ids.take(b_indices)
    order = np.argsort(keys)
    runs = run_offsets(keys.take(order))
    link_counts = group_sums(
        (np.repeat(a_counts, fanout) * b_counts.take(b_indices)).take(order), runs
    )
    keys = keys.take(order.take(runs[:-1]))
    return (
        keys & (4**ID_BITS - 1),
        link_counts,
        np.searchsorted(keys, np.arange(len(groups)) << 2 * ID_BITS),
    )


def _summarize_block(
    alignments: pa.StructArray, get_id_strings: Callable[[int], pa.Array]
) -> pa.Array:
    ids = [alignments.field(f"{side}_ids").flatten().to_numpy() for side in "ab"]
    cuts = [
        sizes_to_offsets(alignments.field(f"{side}_sizes").flatten().to_numpy())
        for side in "ab"
    ]
    if (bits := int(max(side.max(initial=0) for side in ids)).bit_length()) > ID_BITS:
        raise ValueError(f"Token ids must be below {2**ID_BITS}.")
    group_offsets = sizes_to_offsets(
        alignments.field("a_sizes").value_lengths().to_numpy()
    )
    pairs, link_counts, offsets = _count_id_pairs(ids, cuts, group_offsets)
    return to_struct_array(
        n_a=np.diff(cuts[0][group_offsets]),
        n_b=np.diff(cuts[1][group_offsets]),
        n_groups=np.diff(group_offsets),
        n_links=group_sums(link_counts, offsets),
        groups=_format_groups(ids, cuts, group_offsets, get_id_strings(2**bits)),
        pairs=to_list_array(pairs, offsets),
        pair_links=to_list_array(link_counts, offsets),
    )


def _summarize_long_alignment(
    alignment: pa.StructArray, get_id_strings: Callable[[int], pa.Array]
) -> pa.Array:
    """Summarize a single long alignment in chunks of consecutive groups."""
    flat = {
        field.name: alignment.field(field.name).flatten() for field in alignment.type
    }
    starts = np.arange(0, len(flat["a_sizes"]), TOKENS_AT_ONCE)
    chunks = {}
    for side in "ab":
        sizes = flat[f"{side}_sizes"]
        chunks[f"{side}_sizes"] = to_list_array(sizes, np.append(starts, len(sizes)))
        chunks[f"{side}_ids"] = to_list_array(
            flat[f"{side}_ids"],
            sizes_to_offsets(np.add.reduceat(sizes.to_numpy(), starts)),
        )
    parts = pa.concat_arrays(
        [
            _summarize_block(to_struct_array(**chunks).slice(i, 1), get_id_strings)
            for i in range(len(starts))
        ]
    )
    pairs = pa.table(
        {name: parts.field(name).flatten() for name in ("pairs", "pair_links")}
    )
    pairs = (
        pairs.group_by("pairs", use_threads=False)
        .aggregate([("pair_links", "sum")])
        .sort_by("pairs")
    )
    return to_struct_array(
        **{
            name: parts.field(name).to_numpy().sum(keepdims=True)
            for name in ("n_a", "n_b", "n_groups", "n_links")
        },
        groups=pc.binary_join(
            to_list_array(parts.field("groups"), np.array([0, len(parts)])), ";"
        ),
        pairs=to_list_array(pairs["pairs"].to_numpy(), np.array([0, len(pairs)])),
        pair_links=to_list_array(
            pairs["pair_links_sum"].to_numpy(), np.array([0, len(pairs)])
        ),
    )


def summarize(alignment: Column) -> Column:
    """Summarize the output of `align` as a `SUMMARY_TYPE` struct of counts, formatted `groups` and linked id pairs."""

    @arrow_udf(SUMMARY_TYPE)
    def summarize_batch(alignments: pa.Array) -> pa.Array:
        token_offsets = sizes_to_offsets(
            alignments.field("a_ids").value_lengths().to_numpy() + 1
        )[:-1]
        get_id_strings = cache(_build_id_strings)
        summaries = []
        for start, end in itertools.pairwise(
            run_offsets(token_offsets // TOKENS_AT_ONCE).tolist()
        ):
            is_long = len(alignments[end - 1]["a_sizes"]) > TOKENS_AT_ONCE
            summaries.append(
                _summarize_block(alignments[start : end - is_long], get_id_strings)
            )
            if is_long:
                summaries.append(
                    _summarize_long_alignment(alignments[end - 1 : end], get_id_strings)
                )
        return pa.concat_arrays(summaries)

    return summarize_batch(alignment)


def count_pairs(summaries_df: DataFrame) -> DataFrame:
    """Count the rows containing each linked `pair` (`a_id`, `b_id`). `is_best` flags the highest `count` per A id."""
    counts_df = (
        summaries_df.select(explode("pairs").alias("pair")).groupBy("pair").count()
    )
    unpacked_df = counts_df.selectExpr(
        "pair",
        f"shiftright(pair, {ID_BITS}) AS a_id",
        f"pair % {2**ID_BITS} AS b_id",
        "count",
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    return unpacked_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def _broadcast_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest power of two such that at most `limit` pairs have a count at or above it."""
    histogram = counts.groupBy(expr("length(bin(count))")).agg(F.count("*")).collect()
    return next(
        2**exponent
        for exponent in range(63)
        if sum(n_pairs for bits, n_pairs in histogram if bits > exponent) <= limit
    )


def with_link_support(
    summaries_df: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the `pairs` and `pair_links` columns from `summarize` with corpus-wide support metrics for each row.

    A pair's count is the number of rows that contain it, including duplicates and rows with a null id. `count_sum`
    sums that count over a row's links, and `n_best` is the number of links with the highest count for their A id,
    including ties. Both are 0 for a row without links. Existing columns with these names are overwritten and all
    others are preserved. Empty input produces empty output.

    Up to `max_broadcast` of the most frequent pairs use a broadcast join. Only the rarer pairs, which cannot be
    hot keys, are shuffled.
    """
    passthrough_cols = summaries_df.drop(
        "pairs", "pair_links", "n_best", "count_sum"
    ).columns
    payload = struct(*[summaries_df[f"`{name}`"] for name in passthrough_cols]).alias(
        "given"
    )
    indexed_df = summaries_df.select(
        monotonically_increasing_id().alias("row"), payload, "pairs", "pair_links"
    )
    staged_df = write_table(indexed_df, None, "token_links")
    counts_df = materialize(count_pairs(staged_df).select("pair", "count", "is_best"))

    threshold = _broadcast_count_threshold(counts_df, max_broadcast)
    frequent_df = broadcast(counts_df.filter(col("count") >= threshold))
    links_df = staged_df.selectExpr(
        "row", "pair_links", "posexplode(pairs) AS (place, pair)"
    )
    links_df = links_df.selectExpr("row", "pair", "pair_links[place] AS links")
    joined_df = links_df.join(frequent_df, "pair")
    if threshold > 1:
        joined_df = joined_df.unionByName(
            links_df.join(frequent_df, "pair", "left_anti").join(counts_df, "pair")
        )
    totals_df = joined_df.groupBy("row").agg(
        expr("sum(if(is_best, links, 0)) AS n_best"),
        expr("sum(links * count) AS count_sum"),
    )
    return staged_df.join(totals_df, "row", "left").selectExpr(
        "given.*",
        "coalesce(n_best, 0) AS n_best",
        "coalesce(count_sum, 0) AS count_sum",
    )
