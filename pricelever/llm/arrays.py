"""NumPy and Arrow utilities for code that runs on executors.

Ragged data is stored as flat values with `offsets`: group `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so process it in blocks that keep them in the CPU cache.
BLOCK_BYTES = 2**18
ROW_OVERHEAD_BYTES = 64
MAX_PENDING_ROWS = 1_000_000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE = 255


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for every `i` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers; several times faster if value and index fit in 64 bits."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(values, kind="stable")
    packed = (values.astype(np.uint64, copy=False) << index_bits) | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    return (packed & (2**index_bits - 1)).view(np.int64)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def simhash_per_group(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each group: the bits that are set in more than half of its uint64 hashes.

    Eight bit positions are counted in parallel, one per byte of a word, in chunks too short to overflow a byte.
    """
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // _MAX_BYTE)
    starts = np.repeat(offsets[:-1], chunk_counts) + _MAX_BYTE * concat_ranges(
        0, chunk_counts
    )
    non_empty = sizes > 0
    first_chunks = sizes_to_offsets(chunk_counts)[:-1][non_empty]
    half_sizes = sizes[non_empty, None] // 2
    result = np.zeros(len(sizes), np.uint64)
    for shift in range(8):
        partial_counts = np.add.reduceat(
            (hashes >> shift) & _LOW_BIT_OF_EACH_BYTE, starts
        )
        counts = np.add.reduceat(
            partial_counts.view(np.uint8).reshape(-1, 8).astype(np.int64), first_chunks
        )
        result[non_empty] |= (counts > half_sizes).ravel().view(np.uint64) << shift
    return result


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read each 8-byte sliding window as a big-endian unsigned 64-bit integer."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=1).astype(np.uint64)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive row slices of about `block_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // block_bytes).tolist()
    return [slice(start, end) for start, end in itertools.pairwise(boundaries)]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by the integer column `key` to about `batch_size` rows, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) > batch_size:
            combined = pa.concat_batches(pending)
            key_starts = run_offsets(combined[key].to_numpy())[:-1]
            boundaries = key_starts[run_offsets(key_starts // batch_size)[:-1]].tolist()
            yield from (
                combined[start:end] for start, end in itertools.pairwise(boundaries)
            )
            pending = [combined[boundaries[-1] :]]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def preaggregate_counts(
    parts: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums of the column `n` by `keys` in bounded memory, to reduce the task's output."""

    def merge(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    pending: list[pa.Table] = []
    for part in parts:
        pending.append(part)
        if sum(map(len, pending)) > MAX_PENDING_ROWS:
            pending = [merge(pending)]
            pa.default_memory_pool().release_unused()
            if len(pending[0]) > MAX_PENDING_ROWS * 3 // 4:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge(pending).to_batches()
