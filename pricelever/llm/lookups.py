"""Count keys extracted from texts and sum their lookup table values per text, at any vocabulary size.

A bounded number of frequent keys is broadcast and looked up map-side. All other keys are joined.
This keeps hot keys from skewing the join, and the texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    group_sums,
    to_list_array,
    to_struct_array,
    preaggregate_counts,
)
from pricelever.llm.frames import blockwise_udf

MAX_FREQUENT_KEY_BYTES = 32
COUNT_BLOCK_BYTES = 2**21
SLOT_BITS = 20


class KeyExtractor(NamedTuple):
    """A function that splits a block of texts into keys and per-text offsets, together with the SQL type of the keys
    and the block size that gives the fastest lookups.
    """

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str
    block_bytes: int


def _hash_to_slots(int_keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer to its slot in a direct-mapped table of size `2 ** SLOT_BITS`."""
    hashes = int_keys.view(np.uint64) * GOLDEN_RATIO_64
    hashes >>= 64 - SLOT_BITS
    return hashes.view(np.int64)


def _count_integer_keys(parts: Iterable[tuple[pa.Array, bool]]) -> Iterator[pa.Table]:
    """Yield partial counts. Each slot counts its first key, usually a frequent one; collisions are counted per block."""
    (slot_keys, slot_counts), is_occupied = np.zeros(
        (2, 2**SLOT_BITS), np.int64
    ), np.zeros(2**SLOT_BITS, bool)
    # An empty slot needs a sentinel key that hashes elsewhere, and key 0 hashes to slot 0.
    slot_keys[0] = 1
    for keys, is_counted in parts:
        int_keys = keys.to_numpy()
        slots = _hash_to_slots(int_keys)
        misses = np.flatnonzero(slot_keys.take(slots) != int_keys)
        inserts = misses[~is_occupied[slots[misses]]]
        slot_keys[slots[inserts]], is_occupied[slots[inserts]] = int_keys[inserts], True
        collisions = misses[slot_keys[slots[misses]] != int_keys[misses]]
        if is_counted:
            np.add.at(slot_counts, slots, 1)
            np.subtract.at(slot_counts, slots[collisions], 1)
        colliding_keys, counts = np.unique(int_keys[collisions], return_counts=True)
        yield pa.table({"key": colliding_keys, "n": counts * is_counted})
    yield pa.table({"key": slot_keys[is_occupied], "n": slot_counts[is_occupied]})


def _count_generic_keys(parts: Iterable[tuple[pa.Array, bool]]) -> Iterator[pa.Table]:
    """Yield partial counts per block for keys of any type."""
    for keys, is_counted in parts:
        unique_keys, counts = keys.value_counts().flatten()
        yield pa.table({"key": unique_keys, "n": counts.to_numpy() * is_counted})


class _FrequentKeyIndex:
    """Task-local index of the frequent keys, ordered by descending frequency.

    Integer lookups try a direct-mapped table, where each slot holds its most frequent key, then fall back to a full
    hash table. For other key types, Arrow builds a hash table on every call.
    """

    def __init__(self, frequent_keys: pa.Table):
        self.keys, self.index = frequent_keys["key"], None
        self.values = np.append(frequent_keys["value"].to_numpy(), 0.0)
        if pa.types.is_integer(self.keys.type) and len(frequent_keys):
            self.index = pd.Index(self.keys.to_numpy())
            self.owners = np.full(2**SLOT_BITS, len(frequent_keys) - 1, np.int32)
            np.minimum.at(
                self.owners,
                _hash_to_slots(self.index.values),
                np.arange(len(frequent_keys), dtype=np.int32),
            )

    def positions(self, keys: pa.Array) -> np.ndarray:
        """Return each key's index in `values`. Rare keys get -1, which maps to the value 0."""
        if self.index is None:
            return pc.index_in(keys, value_set=self.keys).fill_null(-1).to_numpy()
        int_keys = keys.to_numpy()
        indices = self.owners.take(_hash_to_slots(int_keys)).astype(np.int64)
        misses = np.flatnonzero(self.index.values.take(indices) != int_keys)
        indices[misses] = self.index.get_indexer(int_keys[misses])
        return indices


def count_keys(texts: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Return every distinct `key` in the `text` column with `n`, its count over the rows where `counted` is true."""
    count_fn = _count_integer_keys if keys.sql_type == "BIGINT" else _count_generic_keys

    def extract_keys_by_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, bool]]:
        for batch in batches:
            for is_counted in (True, False):
                selected_texts = (
                    batch["text"]
                    .filter(pc.equal(batch["counted"], is_counted))
                    .cast(pa.string())
                )
                for rows in blocks(
                    selected_texts, min(keys.block_bytes, COUNT_BLOCK_BYTES)
                ):
                    yield keys.split(selected_texts[rows])[0], is_counted

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return preaggregate_counts(count_fn(extract_keys_by_block(batches)), ["key"])

    partial_counts = texts.select("text", "counted").mapInArrow(
        count_partition, f"key {keys.sql_type}, n BIGINT"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _collect_frequent_keys(lookup_table: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` short keys and their values, using the lowest power-of-two threshold on `n` that fits."""
    short_keys = lookup_table.filter(
        f"n > 0 AND octet_length(key) <= {MAX_FREQUENT_KEY_BYTES}"
    )
    histogram = short_keys.groupBy(expr("length(bin(n)) AS digits")).count().collect()
    threshold_bits = next(
        bits
        for bits in range(64)
        if sum(num_keys for bit_length, num_keys in histogram if bit_length > bits)
        <= limit
    )
    frequent_keys = (
        short_keys.filter(f"shiftright(n, {threshold_bits}) > 0")
        .select("key", "n", "value")
        .toArrow()
    )
    return (
        frequent_keys.sort_by([("n", "descending")]).drop_columns("n").combine_chunks()
    )


def sum_frequent_keys(
    text: Column, keys: KeyExtractor, lookup_table: DataFrame, max_broadcast_keys: int
) -> Column:
    """Sum the values of a text's frequent keys. `lookup_table` must be materialised and have `key`, `n` and `value`.

    Returns a struct of `size` (the number of keys), `total` (the sum) and `rare` (the keys left for `sum_rare_keys`).
    """
    broadcast_table = lookup_table.sparkSession.sparkContext.broadcast(
        _collect_frequent_keys(lookup_table, max_broadcast_keys)
    )
    index_cache: list[_FrequentKeyIndex] = []

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.append(_FrequentKeyIndex(broadcast_table.value))
        extracted_keys, offsets = keys.split(texts)
        value_indices = index_cache[0].positions(extracted_keys)
        rare_indices = np.flatnonzero(value_indices < 0)
        return to_struct_array(
            size=np.diff(offsets),
            total=group_sums(index_cache[0].values.take(value_indices), offsets),
            rare=to_list_array(
                extracted_keys.take(rare_indices),
                np.searchsorted(rare_indices, offsets),
            ),
        )

    return blockwise_udf(
        compute_partial_sums,
        text,
        f"size BIGINT, total DOUBLE, rare ARRAY<{keys.sql_type}>",
        keys.block_bytes,
    )


def sum_rare_keys(
    partial_sums: DataFrame, column: str, lookup_table: DataFrame
) -> DataFrame:
    """Join the rare keys in `column` to `lookup_table`, then count the matches and sum their values per `row`.

    The results are `<column>_found` and `<column>_total`. Summing as decimals makes the total independent of row order.
    """
    matched_keys = partial_sums.select(
        "row", explode(f"{column}.rare").alias("key")
    ).join(lookup_table, "key")
    return matched_keys.groupBy("row").agg(
        count("*").alias(f"{column}_found"),
        expr("double(sum(CAST(value AS DECIMAL(18, 14))))").alias(f"{column}_total"),
    )
