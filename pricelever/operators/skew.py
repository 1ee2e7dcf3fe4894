"""Detect hot keys and mitigate data skew with repartitioning and salted joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.workspace import materialize, materialize_partitioned

HOT_ROWS_OPTION = "spark.pricelever.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Lanes are salt buckets. They are hashed to partitions, so many small ones spread more evenly than a few large ones.
MIN_LANES, MAX_LANES = 16, 8192
MAX_BROADCAST_KEYS = 2_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_ROWS_OPTION, str(DEFAULT_HOT_ROWS)))


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the `key_hash` used by `find_hot_keys`. A hash collision with a hot key only causes unnecessary salting."""
    return add_derived_columns(df, key_hash=f"xxhash64({', '.join(keys)})")


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the `key_hash` and salt bucket count (`lanes`) of each hot key, or None if there are none.

    `sizes` must be materialised, with each key's row count in `n`. The result has a broadcast hint if small enough.
    """
    limit = get_hot_key_threshold(sizes.sparkSession)
    hot_keys = with_key_hash(sizes.filter(f"n > {limit}"), keys)
    if not (count := hot_keys.count()):
        return None
    bucket_count_expr = f"int(least(ceil(max(n) * {MIN_LANES} / {limit}), {MAX_LANES}))"
    bucket_counts = hot_keys.groupBy("key_hash").agg(
        *to_aliased_columns(lanes=bucket_count_expr)
    )
    return broadcast(bucket_counts) if count <= MAX_BROADCAST_KEYS else bucket_counts


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the `key_hash` and row count (`key_rows`) of keys with more than `limit` rows, or None if there are none.

    Only hashes are shuffled. The result has a broadcast hint if small enough.
    """
    sizes = (
        with_key_hash(df, keys)
        .groupBy("key_hash")
        .agg(*to_aliased_columns(key_rows="count(*)"))
    )
    frequent_keys = materialize(sizes.filter(f"key_rows > {limit}"))
    if not (count := frequent_keys.count()):
        return None
    return broadcast(frequent_keys) if count <= MAX_BROADCAST_KEYS else frequent_keys


def repartition_non_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot and hot key rows. The second result is None if no key is hot.

    Non-hot rows are repartitioned by key, so per-key windows and aggregations need no further shuffle. `df` is
    scanned once to count the keys, and again for each result.
    """
    # An explicit partition count stops AQE from coalescing partitions that are small only while compressed.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_frequent_keys(df, keys, get_hot_key_threshold(df.sparkSession))
    if hot_keys is None:
        return df.repartition(num_partitions, *keys), None
    hashed_df = with_key_hash(df, keys)
    non_hot_df, hot_df = (
        hashed_df.join(hot_keys, "key_hash", how).drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    return non_hot_df.repartition(num_partitions, *keys), hot_df


def materialize_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialise `df` for repeated grouping or joining on `keys`, with non-hot rows clustered by key.

    Aggregations then shuffle one row per non-hot key regardless of input order, and repeated keys compress well.
    """
    non_hot_df, hot_df = repartition_non_hot_keys(df, keys)
    non_hot_df = non_hot_df.sortWithinPartitions(*keys)
    return materialize(non_hot_df if hot_df is None else non_hot_df.union(hot_df))


def materialize_split_by_skew(
    df: DataFrame, key: str, sizes: DataFrame, order: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Materialise `df` in one pass, split into non-hot and hot key rows. The second result is None if no key is hot.

    Non-hot rows stay partitioned by the string column `key` and sorted by `key` and `order`, so per-key aggregations,
    windows and joins need no further shuffle. Hot rows are spread across all partitions. `sizes` has the row count of
    each `key_hash` in `n`. A key also counts as hot if it has more rows than an average partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def materialize_sorted(input_df: DataFrame) -> DataFrame:
        return materialize_partitioned(
            input_df.repartition(num_partitions, key).sortWithinPartitions(key, *order)
        )

    sizes = materialize(sizes)
    (total_rows,) = sizes.selectExpr("coalesce(sum(n), 0)").first()
    # Regardless of table size, the keys above this limit are few enough to broadcast.
    limit = max(
        min(get_hot_key_threshold(df.sparkSession), total_rows // num_partitions),
        total_rows // MAX_BROADCAST_KEYS,
    )
    if (
        hot_keys := sizes.filter(f"n > {limit}").select(
            "key_hash", *to_aliased_columns(is_hot="true")
        )
    ).isEmpty():
        return materialize_sorted(df), None

    # Replace each hot key with a salt value for the shuffle, saving the original in `hot_key`.
    salt_expr = f"pmod(xxhash64(spark_partition_id(), {', '.join(df.columns)}), {MIN_LANES * num_partitions})"
    flagged_df = with_key_hash(df, [key]).join(broadcast(hot_keys), "key_hash", "left")
    with_saved_key = flagged_df.select(
        *df.columns, *to_aliased_columns(hot_key=f"if(is_hot, {key}, NULL)")
    )
    materialized_df = materialize_sorted(
        with_saved_key.withColumn(
            key, expr(f"if(hot_key IS NULL, {key}, string({salt_expr}))")
        )
    )
    hot_df = materialized_df.filter("hot_key IS NOT NULL").withColumn(
        key, col("hot_key")
    )
    return materialized_df.filter("hot_key IS NULL").drop("hot_key"), hot_df.drop(
        "hot_key"
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `groups` on `keys`, salting hot keys to spread them across tasks.

    `groups` has one row per key. `sizes` must be materialised, with each key's approximate row count in `n`.
    It defaults to `groups`, and should be passed if a hot key may be missing from `groups`.

    Each hot key's row in `groups` is replicated once per salt bucket. Rows of `df` are assigned a bucket by hashing
    `salt`, a comma-separated list of expressions that distinguishes them. The result keeps the bucket (`lane`) and
    bucket count (`lanes`), so aggregating by key and `lane` needs no further shuffle. `how` is "inner" or "left".
    """
    hot_keys = find_hot_keys(groups if sizes is None else sizes, keys)
    if hot_keys is None:
        return add_derived_columns(
            df.join(groups, list(keys), how), lane="0", lanes="1"
        )

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        return (
            with_key_hash(input_df, keys)
            .join(hot_keys, "key_hash", "left")
            .drop("key_hash")
            .fillna({"lanes": 1})
        )

    salted_df = add_derived_columns(
        with_bucket_count(df), lane=f"int(pmod(xxhash64({salt}), lanes))"
    ).drop("lanes")
    replicated_groups = add_derived_columns(
        with_bucket_count(groups), lane="explode(sequence(0, lanes - 1))"
    )
    return salted_df.join(replicated_groups, [*keys, "lane"], how)
