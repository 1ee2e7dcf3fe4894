"""Column expressions and DataFrame transformations shared by the corpus operators."""

import ctypes
import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    char_length,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from pricelever.llm.arrays import BLOCK_BYTES, blocks
from pricelever.operators.skew import salted_join
from pricelever.workspace import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_SALT_BUCKETS = 256
BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    With Spark's default, each worker and its input buffers can grow by several times 64 MiB.
    """
    spark.conf.set(BATCH_OPTION, spark.conf.get(BATCH_OPTION, str(BATCH_BYTES)))


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, then release the worker's unused memory."""

    def map_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(map_and_release, schema)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def ascii_words(text: Column, pattern: str) -> Column:
    """Extract all matches of `pattern` from the text after applying `ascii_lower`."""
    return regexp_extract_all(ascii_lower(text), lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return an array of the integers 1 to `count`, or an empty array if `count` is less than 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, size: int) -> Column:
    """Return space-joined shingles of `size` consecutive words. A shorter, non-empty array yields one shingle."""

    def build_shingles(tokens: Column) -> Column:
        count = least(F.size(tokens), greatest(F.size(tokens) - (size - 1), lit(1)))
        # Avoid slicing, which would copy the whole array for each shingle.
        return transform(
            positions(count),
            lambda start: concat_ws(
                " ", *[get(tokens, start + i) for i in range(-1, size - 1)]
            ),
        )

    return bind_once(words, build_shingles)


def blockwise_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of whole texts in an Arrow UDF. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        results = pa.concat_arrays(
            [func(texts[block]) for block in blocks(texts, block_bytes)]
        )
        _release_memory()
        return results

    return apply_to_blocks(text_or_empty(text))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else df
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: list[str],
    salt: str,
    how: str = "inner",
    size: str = "n",
) -> DataFrame:
    """Join each row to its group. `groups` must be materialised, with each group's row count in the `size` column.

    Broadcasts `groups` if it is small enough. Otherwise uses a shuffle join that salts large groups by `salt`.
    """
    if groups.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(groups), keys, how)
    group_sizes = groups.select(*keys, col(size).alias("n"))
    return salted_join(df, groups, keys, salt, how, group_sizes).drop("lane", "lanes")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join `df` to a much smaller materialised lookup table when the key skew of `df` is unknown.

    `size` is the lookup table's size in narrow rows and defaults to its row count. If it is too large to broadcast,
    the table is replicated into one salt bucket per shuffle partition, up to `MAX_SALT_BUCKETS`. Rows are assigned
    to buckets by hashing `salt`, so every key is salted.
    """
    if (lookup_df.count() if size is None else size) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    n_buckets = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALT_BUCKETS
    )
    salted_df = df.withColumn("lane", expr(f"int(pmod(xxhash64({salt}), {n_buckets}))"))
    replicated_df = lookup_df.withColumn(
        "lane", expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    # Force a sort-merge join, because Spark's size estimate ignores the replication.
    return salted_df.join(replicated_df.hint("merge"), [key, "lane"], how).drop("lane")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null `doc_id`, breaking ties by greatest JSON representation.

    Duplicates are detected from the ID column alone, so only the texts of duplicate rows are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    dup_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not (n_dup_ids := dup_ids.count()):
        return docs
    unique_df, dup_df = (
        docs.join(broadcast_if_small(dup_ids, n_dup_ids), "doc_id", how)
        for how in ("anti", "semi")
    )
    sort_key = struct(text_or_empty(), to_json(struct("*")))
    deduped_df = dup_df.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("chosen")
    )
    return unique_df.unionByName(deduped_df.select("chosen.*")).to(
        docs.schema.toNullable()
    )
