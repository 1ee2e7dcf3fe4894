"""Find near-duplicate listings: products with nearly identical sets of readings, caused by copied listing data.

This is an exact similarity join. Readings unique to one product are excluded, and products with the same shared
readings and total reading count are collapsed into one *pattern*. Candidate pairs come from prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): two patterns can be similar only if they share one of their rarest readings.
"""

from functools import reduce

from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.linkage import find_connected_components
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
)
from pricelever.operators.skew import (
    MIN_LANES,
    repartition_non_hot_keys,
    get_hot_key_threshold,
    salted_join,
    materialize_split_by_skew,
    with_key_hash,
)
from pricelever.workspace import materialize

MIN_SHARED_PERCENT = 80
_READING_COLUMNS = ["observed_at", "price", "demand"]


def _join_group_columns(
    df: DataFrame, groups: DataFrame, keys: list[str], salt: str
) -> DataFrame:
    """Run `salted_join` and drop the helper columns used for salting."""
    return salted_join(df, groups, keys, salt).drop("n", "lane", "lanes")


def _deduplicate_readings(df: DataFrame, hot_df: DataFrame | None) -> list[DataFrame]:
    """Deduplicate `df` and `hot_df` separately, keeping one row per product and reading."""

    def select_timestamped(subset: DataFrame) -> DataFrame:
        return subset.filter("observed_at IS NOT NULL").select(
            "product", *_READING_COLUMNS
        )

    # Unlike `distinct`, this avoids holding a partition in memory if `split_clean_rows_by_skew` pre-sorted the rows.
    window = "OVER (PARTITION BY product, observed_at ORDER BY price, demand)"
    deduplicated = add_derived_columns(
        select_timestamped(df), is_first=f"row_number() {window} = rank() {window}"
    ).filter("is_first")
    return [
        deduplicated.drop("is_first"),
        *(
            []
            if hot_df is None
            else [materialize(select_timestamped(hot_df).distinct())]
        ),
    ]


def _assign_product_ids(
    subsets: list[DataFrame], fitted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted products with their `title` and `n_readings`, and their readings from all `subsets`.

    In both results, `product` is a numeric ID, which is cheaper to shuffle with every reading than a title. Each
    subset is counted and joined separately to avoid reshuffling one that is already partitioned by product.
    """
    sizes = [
        materialize(subset.groupBy("product").agg(*to_aliased_columns(n="count(*)")))
        for subset in subsets
    ]
    product_counts = fitted.join(reduce(DataFrame.union, sizes), "product", "left")
    products = materialize(
        add_derived_columns(
            product_counts,
            n_readings="coalesce(n, 0)",
            number="monotonically_increasing_id()",
        )
    )
    joined = [
        salted_join(
            subset, products, ["product"], ", ".join(_READING_COLUMNS), sizes=counts
        )
        for subset, counts in zip(subsets, sizes, strict=True)
    ]
    readings = reduce(DataFrame.unionByName, joined).select(
        *to_aliased_columns(product="number"), "n_readings", *_READING_COLUMNS
    )
    return products.select(
        *to_aliased_columns(title="product", product="number"), "n_readings"
    ), materialize(readings)


def _find_shared_readings(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose reading is shared by multiple products, with its `frequency`.

    Readings are nearly all unique, so counting them to detect hot keys would cost a second full shuffle. Hash buckets
    are counted instead: a normal-sized bucket contains no hot reading, so its readings can be counted with a window.
    """
    (total_readings,) = products.selectExpr("coalesce(sum(n_readings), 0)").first()
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = MIN_LANES * max(
        num_partitions, total_readings // get_hot_key_threshold(readings.sparkSession)
    )
    bucketed = add_derived_columns(
        readings, bucket=f"pmod(xxhash64({', '.join(_READING_COLUMNS)}), {num_buckets})"
    )
    non_hot_df, hot_df = repartition_non_hot_keys(bucketed, ["bucket"])
    with_frequency = add_derived_columns(
        non_hot_df,
        frequency=f"count(*) OVER (PARTITION BY {', '.join(_READING_COLUMNS)}, bucket)",
    )
    shared = with_frequency.filter("frequency > 1")
    if hot_df is not None:
        hot_counts = (
            hot_df.groupBy(*_READING_COLUMNS)
            .agg(*to_aliased_columns(n="count(*)", frequency="count(*)"))
            .filter("n > 1")
        )
        shared = shared.unionByName(
            _join_group_columns(
                hot_df, materialize(hot_counts), _READING_COLUMNS, "product"
            )
        )
    return materialize(shared.drop("bucket"))


def _assign_patterns(shared: DataFrame, min_percent: int) -> DataFrame:
    """Assign each product with enough shared readings to be linked a `pattern`: the lowest equivalent product ID."""
    hash_exprs = {
        name: f"bit_xor(xxhash64('{name}', {', '.join(_READING_COLUMNS)}))"
        for name in ("high", "low")
    }
    fingerprints = shared.groupBy("product", "n_readings").agg(
        *to_aliased_columns(n_shared="count(*)", **hash_exprs)
    )
    fingerprints = materialize(
        fingerprints.filter(f"100 * n_shared >= {min_percent} * n_readings")
    )
    pattern_keys = ["n_readings", *hash_exprs]
    representatives = materialize(
        fingerprints.groupBy(*pattern_keys).agg(
            *to_aliased_columns(n="count(*)", pattern="min(product)")
        )
    )
    return materialize(
        _join_group_columns(
            fingerprints, representatives, pattern_keys, "product"
        ).drop(*hash_exprs)
    )


def _filter_similar_pairs(
    pairs: DataFrame, readings: DataFrame, sizes: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the pattern pairs that meet the Jaccard threshold. A large pattern's readings are counted in parts."""
    member_sizes = sizes.select(
        *to_aliased_columns(member="product", member_size="n_readings"), "parts"
    )
    leader_sizes = sizes.select(
        *to_aliased_columns(leader="product", leader_size="n_readings")
    )
    size_filter = f"100 * least(member_size, leader_size) >= {min_percent} * greatest(member_size, leader_size)"
    candidates = (
        pairs.join(member_sizes, "member")
        .join(leader_sizes, "leader")
        .filter(size_filter)
    )
    salted_pairs = add_derived_columns(
        candidates, part="explode(sequence(0, parts - 1))"
    )
    return (
        salted_pairs.join(
            readings.select(
                *to_aliased_columns(member="product"), "part", *_READING_COLUMNS
            ),
            ["member", "part"],
        )
        .join(
            readings.select(*to_aliased_columns(leader="product"), *_READING_COLUMNS),
            ["leader", *_READING_COLUMNS],
            "left_semi",
        )
        .groupBy("member", "leader", "member_size", "leader_size")
        .count()
        .filter(f"100 * count >= {min_percent} * (member_size + leader_size - count)")
        .select("member", "leader")
    )


def _select_distinct_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    pair_columns = to_aliased_columns(
        member=f"greatest({left}, {right})", leader=f"least({left}, {right})"
    )
    return df.filter(f"{left} != {right}").select(*pair_columns).distinct()


def _link_patterns(
    shared: DataFrame, patterns: DataFrame, min_percent: int
) -> DataFrame:
    """Map each linked pattern (`member`) to the `leader` of its connected component. Leaders have no row of their own.

    Patterns that share a reading are first compared with a single hub pattern, which clusters near-duplicates in
    linear time. Only those left outside the reading's largest cluster are then paired with the rest.
    """
    representatives = patterns.filter("product = pattern").drop("pattern")
    sizes = add_derived_columns(
        representatives,
        parts=f"ceil(n_shared / {get_hot_key_threshold(shared.sparkSession)})",
    )
    readings = _join_group_columns(
        shared.drop("n_readings"),
        add_derived_columns(sizes, n="n_shared"),
        ["product"],
        ", ".join(_READING_COLUMNS),
    )
    readings = materialize(
        add_derived_columns(
            readings, part=f"pmod(xxhash64({', '.join(_READING_COLUMNS)}), parts)"
        )
    )
    ranked = with_running_aggregates_by_key(
        readings,
        ["product"],
        ["frequency", *_READING_COLUMNS],
        rank=RunningAggregate("sum", "1"),
    )
    prefix_filter = f"100 * (n_shared - rank + 1) >= {min_percent} * n_readings"
    prefixes = materialize(
        ranked.filter(prefix_filter).select("product", *_READING_COLUMNS)
    )

    hubs = materialize(
        prefixes.groupBy(*_READING_COLUMNS).agg(
            *to_aliased_columns(n="count(*)", hub="min_by(product, xxhash64(product))")
        )
    )
    hub_pairs = materialize(
        _select_distinct_pairs(
            _join_group_columns(prefixes, hubs, _READING_COLUMNS, "product"),
            "product",
            "hub",
        )
    )
    components = find_connected_components(
        materialize(_filter_similar_pairs(hub_pairs, readings, sizes, min_percent))
    )
    if (multi_pair_readings := hubs.filter("n > 2")).isEmpty():
        return components

    clustered = add_derived_columns(
        prefixes.join(components.toDF("product", "leader"), "product", "left"),
        family="coalesce(leader, product)",
    )
    clustered = materialize(
        _join_group_columns(
            clustered.drop("leader"),
            multi_pair_readings.drop("hub"),
            _READING_COLUMNS,
            "product",
        )
    )
    cluster_sizes = (
        clustered.groupBy(*_READING_COLUMNS, "family")
        .count()
        .groupBy(*_READING_COLUMNS)
    )
    reading_stats = materialize(
        cluster_sizes.agg(
            *to_aliased_columns(n="sum(count)", main="max_by(family, count)")
        )
    )
    minority_patterns = _join_group_columns(
        clustered, reading_stats, _READING_COLUMNS, "product"
    ).filter("family != main")
    minority_patterns = minority_patterns.select(
        *_READING_COLUMNS,
        *to_aliased_columns(outsider="product", other_family="family"),
    )
    cross_cluster_pairs = salted_join(
        clustered, minority_patterns, _READING_COLUMNS, "product", sizes=reading_stats
    ).filter("family != other_family")
    remaining_pairs = _select_distinct_pairs(
        cross_cluster_pairs, "product", "outsider"
    ).join(hub_pairs, ["member", "leader"], "left_anti")
    return find_connected_components(
        materialize(
            _filter_similar_pairs(remaining_pairs, readings, sizes, min_percent).union(
                components
            )
        )
    )


def split_clean_rows_by_skew(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Materialize clean rows, split into non-hot and hot products. The former need no reshuffle to fit or count."""
    sizes = (
        with_key_hash(df, ["product"])
        .groupBy("key_hash")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    return materialize_split_by_skew(
        df.select("product", *_READING_COLUMNS), "product", sizes, _READING_COLUMNS
    )


def find_duplicate_groups(
    df: DataFrame,
    fitted: DataFrame,
    min_shared_percent: int = MIN_SHARED_PERCENT,
    hot_df: DataFrame | None = None,
) -> DataFrame:
    """Return each `product` in `fitted` with its `n_readings` and its group's `group_size` and `kept_product`.

    A product's clean rows must be entirely in `df` or entirely in `hot_df`. A reading is a distinct combination of
    time, price and demand; rows without a timestamp are ignored. Two products are linked if the Jaccard similarity of
    their readings is at least `min_shared_percent`, and each connected component forms a group. Its `kept_product` is
    the member with the most readings, with ties broken by ascending title.
    """
    if not 0 < min_shared_percent <= 100:
        raise ValueError("min_shared_percent must be above 0 and at most 100.")
    products, readings = _assign_product_ids(
        _deduplicate_readings(df, hot_df), materialize(fitted.select("product"))
    )
    shared = _find_shared_readings(readings, products)
    patterns = _assign_patterns(shared, min_shared_percent)

    links = _link_patterns(shared, patterns, min_shared_percent)
    pattern_leaders = links.toDF("pattern", "leader").union(
        links.select("leader", "leader").distinct()
    )
    # Products with the same pattern are grouped if they are similar to each other, or all similar to another pattern.
    is_similar = f"100 * n_shared >= {min_shared_percent} * (2 * n_readings - n_shared)"
    pattern_sizes = materialize(
        patterns.groupBy("pattern").agg(*to_aliased_columns(n="count(*)"))
    )
    matched = salted_join(
        patterns, pattern_leaders, ["pattern"], "product", "left", sizes=pattern_sizes
    )
    clusters = matched.select(
        "product",
        *to_aliased_columns(
            family=f"coalesce(leader, if({is_similar}, pattern, product))"
        ),
    )
    members = add_derived_columns(
        products.join(clusters, "product", "left"), own="coalesce(family, product)"
    )
    group_aggs = to_aliased_columns(
        n="count(*)",
        group_size="count(*)",
        kept_product="min(struct(-n_readings, title)).title",
    )
    groups = materialize(members.groupBy("own").agg(*group_aggs))
    with_groups = _join_group_columns(members, groups, ["own"], "product")
    return with_groups.select(
        *to_aliased_columns(product="title"), "n_readings", "group_size", "kept_product"
    )
