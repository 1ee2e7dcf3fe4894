"""Encode texts as distinct, randomly sampled SentencePiece segmentations, and decode ids back to text."""

import itertools
from collections.abc import Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from pricelever.llm.arrays import (
    to_binary_array,
    blocks,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
)
from pricelever.llm.frames import map_batches, text_or_empty
from pricelever.llm.gumbel_search import (
    NOISE_SPAN,
    GumbelSearch,
    Sample,
    log_inclusion,
    derive_seeds,
)
from pricelever.llm.lattice import MAX_UNIT_BYTES, build_lattice, unit_offsets
from pricelever.llm.pieces import Vocabulary

SAMPLE_SCHEMA = """doc_id BIGINT, sample INT, ids ARRAY<INT>, n_pieces BIGINT, log_probability DOUBLE,
    log_inclusion DOUBLE, round_trip BOOLEAN"""
# Larger blocks let more repeated words share the same part of the lattice.
LATTICE_BLOCK_BYTES = 2**19
# Texts longer than this are searched in chunks of about this size.
STRETCH_BYTES = 2**18


class _Prefix(NamedTuple):
    priority: float | None
    log_probability: float
    stretches: tuple[np.ndarray, ...]


def _decode_ids(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    _, byte_offsets, data = surfaces.take(ids.flatten()).buffers()
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    decoded = to_binary_array(
        data or b"", np.frombuffer(byte_offsets, np.int32)[offsets]
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )


def _split_into_chunks(
    data: np.ndarray, vocabulary: Vocabulary
) -> Iterator[np.ndarray]:
    """Split a text into chunks at unit boundaries."""
    while len(data) > STRETCH_BYTES:
        window = data[: STRETCH_BYTES + MAX_UNIT_BYTES + 4]
        boundaries = unit_offsets(window, np.array([0, len(window)]), vocabulary)
        chunk, data = np.split(
            data, [boundaries[np.searchsorted(boundaries, STRETCH_BYTES)]]
        )
        yield chunk
    yield data


def _search_in_chunks(
    data: np.ndarray,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
) -> tuple[list[Sample], np.ndarray]:
    """Beam search one text of any length chunk by chunk, with the same output distribution as `GumbelSearch.run`.

    Every path passes through each chunk boundary, so the top paths always extend the top prefixes at that boundary.
    """
    beam = [_Prefix(None, 0.0, ())]
    threshold = -np.inf
    for chunk in _split_into_chunks(data, vocabulary):
        offsets, candidates = np.array([0, len(chunk)]), []
        lattice = build_lattice(chunk, offsets, vocabulary, alpha)
        for priority, log_prob, pieces in beam:
            seeds = derive_seeds(seeds, -2)
            # Only the prefix's best continuation is needed, unless noise could push another above the threshold.
            n_paths = samples if log_prob + NOISE_SPAN > threshold else 1
            best_priority = None if priority is None else priority - log_prob
            paths, [chunk_threshold] = GumbelSearch(
                lattice, offsets, seeds, n_paths, best_priority
            ).run()
            threshold = max(threshold, log_prob + chunk_threshold)
            for path in (path for path in paths if len(path.texts)):
                candidates.append(
                    _Prefix(
                        log_prob + path.priority[0],
                        log_prob + path.log_probability[0],
                        (*pieces, path.pieces),
                    )
                )
        candidates.sort(key=attrgetter("priority"), reverse=True)
        beam = candidates[:samples]
        threshold = max(
            [threshold, *(prefix.priority for prefix in candidates[samples:])]
        )

    def to_sample(prefix: _Prefix) -> Sample:
        pieces = np.concatenate(prefix.stretches)
        scores = np.array([[prefix.log_probability], [prefix.priority]])
        return Sample(
            np.zeros(1, np.int64), pieces, np.array([0, len(pieces)]), *scores
        )

    return list(map(to_sample, beam)), np.array([threshold])


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield blocks of short texts, then each long text as its own block."""
    is_long = pc.binary_length(batch["text"]).to_numpy() >= STRETCH_BYTES
    short_docs = batch.filter(~is_long)
    yield from (
        short_docs[rows] for rows in blocks(short_docs["text"], LATTICE_BLOCK_BYTES)
    )
    yield from (batch.slice(row, 1) for row in np.flatnonzero(is_long))


def _encode_block(
    block: pa.RecordBatch, vocabulary: Vocabulary, samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    texts = block["text"].cast(pa.binary())
    seeds = block["seed"].to_numpy()
    # Prepend a space (SentencePiece's dummy prefix) so that the first word is tokenised like any other.
    data, offsets = flatten_bytes(
        pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
        )
    )
    if offsets[1] > STRETCH_BYTES:
        results, threshold = _search_in_chunks(data, seeds, vocabulary, samples, alpha)
    else:
        results, threshold = GumbelSearch(
            build_lattice(data, offsets, vocabulary, alpha), offsets, seeds, samples
        ).run()
    for sample_number, sample in enumerate(results, 1):
        ids = to_list_array(sample.pieces, sample.piece_offsets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(sample.texts),
                "sample": np.full(len(ids), sample_number, np.int32),
                "ids": ids,
                "n_pieces": np.diff(sample.piece_offsets),
                "log_probability": sample.log_probability,
                "log_inclusion": log_inclusion(
                    sample.log_probability, threshold[sample.texts]
                ),
                "round_trip": pc.equal(
                    _decode_ids(ids, vocabulary.surfaces), texts.take(sample.texts)
                ),
            }
        )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample segmentations of each full text without replacement, as rows of `SAMPLE_SCHEMA`.

    Each text gets `samples` segmentations, or all of them if it has fewer. A lower `alpha` makes sampling more
    uniform. `log_inclusion` is the segmentation's log inclusion probability: weighting by
    `exp(log_probability - log_inclusion)` makes sums over the samples unbiased. `round_trip` indicates whether the
    ids decode back to the text. Encoding is lossless: no Unicode normalisation is applied, and out-of-vocabulary
    characters use byte fallback.

    Sampling is deterministic given `seed`, `doc_id` and the text, so retries and duplicate rows produce the same
    samples. A null id is treated like any other key. Null or empty text produces one sample with no ids. Other
    columns are ignored, and empty input returns an empty result.

    Long texts are searched in chunks, so a task needs only about 15 times the text size in memory, mostly for the
    result. In an unbroken run of over 1,024 bytes, such as a horizontal rule, a piece boundary is forced about every
    1,024 bytes.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1.")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in itertools.chain.from_iterable(map(_split_into_blocks, batches)):
            yield from _encode_block(
                block, Vocabulary(*broadcast_vocabulary.value), samples, alpha
            )

    key = col("doc_id").cast("bigint")
    seeded = docs.select(
        key.alias("doc_id"),
        text_or_empty().alias("text"),
        xxhash64(lit(seed), key).alias("seed"),
    )
    return map_batches(seeded, encode_batches, SAMPLE_SCHEMA)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null ids, out-of-range ids and control symbols are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces = SparkSession.active().sparkContext.broadcast(vocabulary.surfaces)

    @arrow_udf("BINARY")
    def join_pieces(rows: pa.Array) -> pa.Array:
        return pc.if_else(rows.is_valid(), _decode_ids(rows, surfaces.value), None)

    valid_ids = F.filter(
        ids, lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1)
    )
    return make_valid_utf8(join_pieces(valid_ids).cast("string"))
