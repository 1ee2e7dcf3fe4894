"""Find the few keys shared by multiple members, where each member has dozens of keys.

Shuffling one row per key would cost more than computing the keys. Each task therefore partitions its keys into
shards and shuffles each shard as a few packed arrays. The receiving task sorts the shard and keeps the colliding
keys, which are shuffled back to their members in the same way.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    group_sums,
    mix64,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from pricelever.llm.buckets import map_groups
from pricelever.llm.frames import map_batches

KEYS_AT_ONCE = 2**19
# A task sends at most this many members of a key to its shard. The overflow is known to collide and is routed separately.
LARGE_BUCKET_SIZE = 32
# A bucket with fewer members than this derives its id from their identities.
SMALL_BUCKET_SIZE = 8

MemberFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= KEYS_AT_ONCE:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _pack_by_shard(
    entries: pa.RecordBatch, num_shards: int, id_fields: Sequence[str]
) -> pa.RecordBatch:
    """Pack the `low` 32 bits of the keys and their fields into one row per shard, plus one for its overflow members."""
    keys = entries["key"].to_numpy()
    pack_ids = ((keys >> 32) * num_shards >> 32).view(np.int64)
    # Counting by the low 16 bits rules out nearly all keys, so only the remainder needs sorting.
    bins = keys.view(np.int64) & (2**16 - 1)
    frequent = np.flatnonzero((np.bincount(bins) > LARGE_BUCKET_SIZE).take(bins))
    frequent = frequent[
        np.lexsort(
            [
                entries[name].to_numpy()[frequent]
                for name in (*reversed(id_fields), "key")
            ]
        )
    ]
    pack_ids[
        frequent[
            concat_ranges(0, np.diff(run_offsets(keys[frequent]))) >= LARGE_BUCKET_SIZE
        ]
    ] += num_shards
    order = np.argsort(
        pack_ids.astype(np.min_scalar_type(2 * num_shards)), kind="stable"
    )
    offsets = run_offsets(pack_ids.take(order))
    is_overflow, shard = np.divmod(pack_ids.take(order.take(offsets[:-1])), num_shards)
    fields = {name: entries[name].to_numpy() for name in entries.schema.names[1:]} | {
        "low": keys.astype(np.uint32)
    }
    return pa.record_batch(
        {
            "route": np.where(
                is_overflow,
                ~((shard + int(keys.sum() % num_shards)) % num_shards),
                shard,
            ),
            "shard": shard,
        }
        | {
            name: to_binary_array(
                values.take(order).view(np.uint8), offsets * values.itemsize
            )
            for name, values in fields.items()
        }
    )


def _hash_identity(members: np.ndarray, id_fields: Sequence[str]) -> np.ndarray:
    return reduce(
        lambda acc, field: mix64(acc + members[field].astype(np.uint64)),
        id_fields,
        GOLDEN_RATIO_64,
    )


def _find_colliding_members(
    batch: pa.RecordBatch,
    record: np.dtype,
    id_fields: Sequence[str],
    member_filter: MemberFilter | None,
) -> np.ndarray:
    """Return a record for each member of a colliding key, given all packed rows of one route."""
    low, offsets = flatten_bytes(batch["low"])
    low = low.view(np.uint32)
    is_overflow = batch["route"][0].as_py() < 0
    order = stable_argsort(low)
    equals_next = np.diff(low.take(order)) == 0
    order = order[
        np.append(equals_next, False) | np.append(False, equals_next) | is_overflow
    ]
    members = np.zeros(len(order), record)
    members["bucket"] = np.repeat(
        batch["shard"].to_numpy(), np.diff(offsets) // 4
    ).take(order) << 32 | low.take(order)
    for name in record.names[:-1]:
        members[name] = flatten_bytes(batch[name])[0].view(record[name]).take(order)
    if is_overflow:
        return members

    sizes = np.diff(run_offsets(members["bucket"]))
    is_complete = np.repeat(sizes < LARGE_BUCKET_SIZE, sizes)
    if member_filter:
        selected = np.flatnonzero(member_filter(members, sizes))
        members = members.take(selected)
        is_complete = is_complete.take(selected)
    sizes = np.diff(offsets := run_offsets(members["bucket"]))
    bucket_ids = ~(group_sums(_hash_identity(members, id_fields), offsets) >> 8).view(
        np.int64
    )
    members["bucket"] = np.where(
        is_complete & np.repeat(sizes < SMALL_BUCKET_SIZE, sizes),
        np.repeat(bucket_ids, sizes),
        members["bucket"],
    )
    return members


def _route_to_owners(
    members: np.ndarray, owner_field: str, num_routes: int
) -> pa.RecordBatch:
    route = (_hash_identity(members, [owner_field]) % num_routes).view(np.int64)
    order = stable_argsort(route)
    offsets = run_offsets(route.take(order))
    records = to_binary_array(
        members.take(order).view(np.uint8), offsets * members.itemsize
    )
    return pa.record_batch(
        {"route": route.take(order.take(offsets[:-1])), "records": records}
    )


def _unpack_members(
    batch: pa.RecordBatch, record: np.dtype, id_fields: Sequence[str]
) -> np.ndarray:
    members = flatten_bytes(batch["records"])[0].view(record)
    hashes = _hash_identity(members, [*id_fields, "bucket"])
    order = stable_argsort(hashes >> 24)
    members = members.take(order.take(run_offsets(hashes.take(order))[:-1]))
    return members.take(
        np.lexsort([members[name] for name in ("bucket", *reversed(id_fields))])
    )


def find_key_collisions(
    df: DataFrame,
    generate_keys: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    fields: np.dtype,
    id_fields: Sequence[str],
    expected_keys: float,
    build_output: Callable[[np.ndarray], pa.RecordBatch],
    output_schema: str,
    member_filter: MemberFilter | None = None,
) -> DataFrame:
    """Find keys shared by multiple members and apply `build_output` to those members.

    `generate_keys` maps rows to batches of a uniformly distributed, unsigned 64-bit `key` followed by the numeric
    `fields`, of which `id_fields` identify a member. `build_output` receives records of the fields and the key's
    `bucket`, sorted by `id_fields` and bucket. Records with the same value of the first id field arrive together.
    A small bucket gets a negative id derived from its members, so the same members have one bucket however many keys
    they share. Rarely, two keys share a bucket by chance. `df` must be materialized or sorted, so that a retried task
    produces the same packed rows.

    `member_filter` receives the records of consecutive buckets and their sizes, and returns a mask of members to keep.
    A bucket of `LARGE_BUCKET_SIZE` or more may also have overflow members, which are all kept; its first member by
    `id_fields` is never among them.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(math.ceil(expected_keys / KEYS_AT_ONCE), num_partitions)
    record = np.dtype([*fields.descr, ("bucket", "i8")])

    def pack_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_by_shard(entries, num_shards, id_fields)
            for entries in _coalesce_batches(generate_keys(batches))
        )

    def detect_collisions(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _route_to_owners(
            _find_colliding_members(batch, record, id_fields, member_filter),
            id_fields[0],
            num_shards,
        )

    packed_schema = ", ".join(
        [
            "route BIGINT, shard BIGINT",
            *(f"{name} BINARY" for name in (*fields.names, "low")),
        ]
    )
    collisions = map_groups(
        map_batches(df, pack_keys, packed_schema),
        "route",
        detect_collisions,
        "route BIGINT, records BINARY",
        at_once=1,
    )
    return map_groups(
        collisions,
        "route",
        lambda batch: build_output(_unpack_members(batch, record, id_fields)),
        output_schema,
        at_once=1,
    )
