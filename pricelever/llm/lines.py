"""Deduplicate lines across the corpus, keeping one occurrence per group of exact or near duplicates.

Exact duplicates are detected by digest, and all but the first are removed. The remaining lines are bucketed by SimHash
block, and text is fetched only for lines that collide. Members of a large bucket are first compared with a single
pivot, which connects a cluster of near duplicates in linear time. Each candidate pair that is still unconnected is
then verified exactly once.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from pricelever.llm.buckets import map_groups, assign_tiles
from pricelever.llm.collisions import find_key_collisions
from pricelever.llm.components import EDGE_SCHEMA, connected_components
from pricelever.llm.frames import (
    bind_once,
    blockwise_udf,
    join_groups,
    deduplicate_by_id,
    text_or_empty,
)
from pricelever.llm.line_matching import (
    LINE_FEATURES_TYPE,
    COLLISION_SCHEMA,
    KEY_FIELDS,
    SKETCH,
    SPOTS,
    FILTER_COLUMNS,
    LineMatching,
    describe_lines,
    encounters_of,
)
from pricelever.sources.tables import write_table
from pricelever.workspace import materialize

SLICE_ROWS = 256
# A bucket with more members than this gets a pivot.
PIVOT_ROWS = 8
SIZING_SAMPLE_DOCS = 200
MEMBERS_AT_ONCE, LINES_AT_ONCE = 50_000, 20_000
_MAYBE_LARGE_BUCKET_FILTER = "bucket >= 0"


def _find_line_collisions(texts: DataFrame, matcher: LineMatching) -> DataFrame:
    """Return a `COLLISION_SCHEMA` row for each document containing a line that shares a key with another line."""
    # This estimate only sets the number of shards.
    avg_lines_per_doc = (
        texts.limit(SIZING_SAMPLE_DOCS)
        .selectExpr(r"coalesce(avg(size(split(text, '\n'))), 0)")
        .first()[0]
    )
    estimated_keys = texts.count() * avg_lines_per_doc * matcher.blocks
    id_columns = ["doc_id", "line_no"]
    sorted_docs = texts.sortWithinPartitions("doc_id")
    return find_key_collisions(
        sorted_docs,
        matcher.keys,
        KEY_FIELDS,
        id_columns,
        estimated_keys,
        encounters_of,
        COLLISION_SCHEMA,
        matcher.narrow,
    )


def _fetch_candidate_lines(texts: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return each candidate line with a node id, its location (`place`), collisions (`meetings`) and features."""

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "suspects",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    candidate_docs = texts.join(collisions.filter("size(suspects) > 0"), "doc_id")
    candidate_lines = candidate_docs.select(
        "doc_id", inline(bind_once(split("text", "\n"), attach_line_text))
    )
    return candidate_lines.withColumn(
        "described", blockwise_udf(describe_lines, col("line"), LINE_FEATURES_TYPE)
    ).selectExpr(
        "monotonically_increasing_id() AS node",
        "struct(doc_id, line_no) AS place",
        "meetings",
        "described.*",
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, matcher: LineMatching
) -> DataFrame:
    """Return match edges for materialised (`node`, `parent`) pairs, sending a line once per `tile` that needs it."""
    tile_nodes = pairs.selectExpr(
        "tile", "explode(array(node, parent)) AS node"
    ).distinct()
    tiles = tile_nodes.join(lines.select("node", "line"), "node").unionByName(
        pairs, allowMissingColumns=True
    )
    return map_groups(tiles, "tile", matcher.links, EDGE_SCHEMA, LINES_AT_ONCE)


def _explode_buckets(lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode to one row per line and bucket, with the line's `FILTER_COLUMNS` and `earlier` collisions."""
    return lines.selectExpr(
        "*", "posexplode(meetings) AS (number, meeting)"
    ).selectExpr(
        f"meeting & -{SPOTS} AS bucket",
        f"tinyint(meeting & {SPOTS - 1}) AS spot",
        "slice(meetings, 1, number) AS earlier",
        *["node", "size", *SKETCH, *extra_exprs],
    )


def _find_pivot_pairs(
    lines: DataFrame, matcher: LineMatching, slice_rows: int
) -> DataFrame | None:
    """Return candidate pairs between each large bucket's pivot and its other members, or None if no bucket is large."""

    @arrow_udf("BOOLEAN")
    def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
        features = [
            [side.field(name).to_numpy() for name in FILTER_COLUMNS]
            for side in (left, right)
        ]
        return pa.array(matcher.are_close(*features))

    members = (
        _explode_buckets(lines, "place.doc_id")
        .drop("earlier")
        .filter(_MAYBE_LARGE_BUCKET_FILTER)
    )
    # Mix two pivot strategies: the earliest line is likely the original; one picked by hash is likely in the largest cluster.
    pivot = min_by(
        struct("node", *FILTER_COLUMNS),
        expr("struct((xxhash64(bucket) & 1) * doc_id, xxhash64(node))"),
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("n"), pivot.alias("pivot")
    )
    if (pivots := materialize(bucket_stats.filter(f"n > {PIVOT_ROWS}"))).isEmpty():
        return None
    pairs = join_groups(members, pivots, ["bucket"], "node").filter(
        "node != pivot.node"
    )
    endpoints = [
        expr("greatest(node, pivot.node) AS node"),
        expr("least(node, pivot.node) AS parent"),
    ]
    tile = expr(
        f"min(xxhash64(bucket, pmod(xxhash64(node), ceil(n / {slice_rows})))) AS tile"
    )
    return materialize(
        pairs.filter(is_candidate_pair(struct(*FILTER_COLUMNS), "pivot"))
        .groupBy(*endpoints)
        .agg(tile)
    )


def _build_match_edges(
    lines: DataFrame, matcher: LineMatching, slice_rows: int
) -> DataFrame:
    """Build edges connecting the near duplicates among distinct `lines` that share a bucket."""

    def find_candidate_pairs(members: DataFrame, is_connected_expr: str) -> DataFrame:
        tiles = assign_tiles(members, slice_rows, is_connected_expr).select(
            "tile", "side", "node", "component", "earlier", *FILTER_COLUMNS
        )
        return map_groups(
            tiles,
            "tile",
            matcher.open_pairs,
            f"{EDGE_SCHEMA}, tile BIGINT",
            MEMBERS_AT_ONCE,
        )

    if (pivot_pairs := _find_pivot_pairs(lines, matcher, slice_rows)) is None:
        return _verify_pairs(
            materialize(
                find_candidate_pairs(
                    _explode_buckets(lines, "node AS component"), "false"
                )
            ),
            lines,
            matcher,
        )
    pivot_components = connected_components(_verify_pairs(pivot_pairs, lines, matcher))
    clustered_lines = materialize(
        lines.drop("line", "place").join(pivot_components, "node", "left")
    )
    members = _explode_buckets(
        clustered_lines, "coalesce(component, node) AS component"
    )
    component_sizes = (
        members.filter(_MAYBE_LARGE_BUCKET_FILTER)
        .groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
    )
    bucket_stats = component_sizes.agg(
        F.sum("count").alias("n"), max_by("component", "count").alias("largest")
    )
    members = join_groups(
        members,
        materialize(bucket_stats.filter(f"n > {slice_rows}")),
        ["bucket"],
        "node",
        "left",
    )
    unverified_pairs = find_candidate_pairs(
        members.drop("n"), "component <=> largest"
    ).join(pivot_pairs, ["node", "parent"], "left_anti")
    return _verify_pairs(materialize(unverified_pairs), lines, matcher).union(
        pivot_components
    )


def _find_lines_to_remove(
    texts: DataFrame, matcher: LineMatching, slice_rows: int
) -> DataFrame:
    """Return `removed_lines` for each affected `doc_id`: the lines that are not the first in their duplicate group."""
    collisions = materialize(_find_line_collisions(texts, matcher))
    lines = write_table(
        _fetch_candidate_lines(texts, collisions), None, "suspect_lines"
    )
    clustered_lines = lines.join(
        connected_components(_build_match_edges(lines, matcher, slice_rows)),
        "node",
        "left",
    )
    first_occurrences = clustered_lines.groupBy(coalesce("component", "node")).agg(
        F.min("place").alias("place")
    )
    removal_candidates = collisions.selectExpr(
        "doc_id", "explode(copies) AS line_no"
    ).union(lines.select("place.*"))
    flagged_lines = removal_candidates.selectExpr("*", "NULL AS stays").union(
        first_occurrences.select("place.*", "place.line_no")
    )
    removed_lines = expr(
        "sort_array(array_except(collect_list(line_no), collect_list(stays))) AS removed_lines"
    )
    return (
        flagged_lines.groupBy("doc_id")
        .agg(removed_lines)
        .filter("size(removed_lines) > 0")
    )


def remove_duplicate_lines(
    docs: DataFrame,
    matcher: LineMatching = LineMatching(),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove lines from `text` that match an earlier line in the corpus, directly or transitively.

    Lines are ordered by document id, then line number. They are split on "\\n" and compared in lower case, using only
    letters, digits and combining marks; lines with no words are always kept. Other columns are preserved, and
    `removed_lines` is added or overwritten with the zero-based numbers of the removed lines.

    Null text stays null, and empty input produces empty output. Rows that share an id are deduplicated by keeping the
    greatest text, with ties broken by the greatest JSON representation. Rows with a null id cannot be ordered and
    keep all their lines. Lines are never truncated for comparison; see `are_similar` for the cost.

    `slice_rows` limits the number of lines a task compares at a time and does not affect the result. Lines just below
    the similarity threshold, such as those sharing two thirds of their text, must all be compared pairwise.
    """
    docs = docs.drop("removed_lines")
    unique_docs = deduplicate_by_id(docs)
    texts = unique_docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    removals = _find_lines_to_remove(texts, matcher, slice_rows)

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = when(isnull("removed_lines"), col("text")).otherwise(
        bind_once(split("text", "\n"), rebuild_text)
    )
    docs_with_removals = unique_docs.join(removals, "doc_id", "left")
    return (
        docs.filter("doc_id IS NULL")
        .unionByName(docs_with_removals, allowMissingColumns=True)
        .withColumns(
            {
                "text": deduplicated_text,
                "removed_lines": coalesce("removed_lines", array()),
            }
        )
    )
