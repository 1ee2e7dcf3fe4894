"""Build a Merkle manifest for a dataset: a root hash that commits to every row, plus an inclusion proof per row.

Each section of the dataset, such as a language, has its own tree, and the section roots (*subroots*) form a top-level
tree. Each level is built with a single aggregation that pivots every parent's children into one column per slot.
Hashing the concatenated slots gives the parent's hash; the slots other than a child's own are its siblings.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from pricelever.llm.frames import join_groups
from pricelever.operators.ordering import rank_globally
from pricelever.sources import files
from pricelever.workspace import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
PROOF_TYPE = "ARRAY<STRUCT<before: STRING, after: STRING>>"


@dataclass(frozen=True)
class Manifest:
    """A Merkle `root` (None for an empty table) with its section and proof tables. Hashes are lower-case hex SHA-256.

    `sections` has the columns `section`, `n_rows` and `subroot`. `proofs` has `doc_id`, `leaf`, `subroot`, `root`,
    `note` and `proof`. A proof lists, from leaf to root, the concatenated sibling hashes `before` and `after` the
    row's node at each level.
    """

    root: str | None
    sections: DataFrame
    proofs: DataFrame

    def write(self, path: str) -> None:
        """Write both tables as Parquet to a new versioned subdirectory, marking it complete once both are written."""
        spark = self.proofs.sparkSession
        version_dir = f"{path}/{files.new_attempt_name(max(files.list_complete_attempts(spark, path), default=0) + 1)}"
        self.proofs.write.parquet(f"{version_dir}/proofs")
        self.sections.withColumn("root", lit(self.root).cast("string")).write.parquet(
            f"{version_dir}/sections"
        )
        files.mark_complete(spark, version_dir)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the latest complete manifest under `path`. Its `root` is only as trustworthy as that location."""
        if not (versions := files.list_complete_attempts(spark, path)):
            raise FileNotFoundError(f"There is no manifest in {path}.")
        version_dir = files.literal(f"{path}/{versions[max(versions)]}")
        sections, proofs = (
            spark.read.parquet(f"{version_dir}/{table}")
            for table in ("sections", "proofs")
        )
        return cls(
            sections.agg(F.max("root")).first()[0], sections.drop("root"), proofs
        )


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Hash the fields, encoding each as `<byte length>:<text>`, or as `-` if it is null."""
    texts = [field.cast("string") for field in fields]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was altered."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_hashes(proof: Column) -> Column:
    """Concatenate all sibling hashes in a proof, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


def _build_merkle_levels(
    nodes: DataFrame, max_width: int, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the pivoted child hashes for every level, bottom-up, and the root node of each tree.

    Each node has a `tree`, a zero-based `index`, a `hash` and the `width` of its level. Once a tree is reduced to a
    single node, that node is propagated unchanged until the taller trees are complete.
    """
    slot_aggs = [
        expr(f"max(if(index % {fanout} = {slot}, hash, NULL)) AS slot_{slot}")
        for slot in range(fanout)
    ]
    slot_columns = ", ".join(f"slot_{slot}" for slot in range(fanout))
    levels: list[DataFrame] = []
    while not levels or fanout ** len(levels) < max_width:
        levels.append(
            materialize(
                nodes.groupBy(
                    "tree", "width", expr(f"index DIV {fanout} AS parent")
                ).agg(*slot_aggs)
            )
        )
        nodes = levels[-1].selectExpr(
            "tree",
            "parent AS index",
            f"if(width = 1, slot_0, sha2(concat_ws('', {slot_columns}), 256)) AS hash",
            f"(width + {fanout - 1}) DIV {fanout} AS width",
        )
    return levels, nodes


def _attach_proofs(
    nodes: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Propagate the `top` hash and `proof` of each `tree` down to its leaf `nodes`, adding one proof step per level.

    Each level is joined to its parent level, so join sizes shrink geometrically towards the root and completed proofs
    are never shuffled.
    """

    def build_siblings_sql(comparison: str) -> str:
        siblings = [
            f"if({slot} {comparison} index % {fanout}, above.slot_{slot}, NULL)"
            for slot in range(fanout)
        ]
        return f"concat_ws('', {', '.join(siblings)})"

    step_sql = f"named_struct('before', {build_siblings_sql('<')}, 'after', {build_siblings_sql('>')})"
    proof_sql = f"if(above.width = 1, above.proof, array_prepend(above.proof, {step_sql})) AS proof"
    current_level = levels[-1].join(roots, "tree")
    for children in [
        *(level.withColumn("index", col("parent")) for level in reversed(levels[:-1])),
        nodes,
    ]:
        parents = current_level.selectExpr(
            "tree", "parent AS family", "struct(*) AS above"
        )
        joined = children.withColumn("family", expr(f"index DIV {fanout}")).join(
            parents, ["tree", "family"]
        )
        current_level = joined.selectExpr(*children.columns, "above.top", proof_sql)
    return current_level


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    section: str = "lang",
    fanout: int = FANOUT,
    note: Column | None = None,
) -> Manifest:
    """Hash each row's `fields` into a leaf, then combine the leaves, `fanout` at a time, into subroots and a root.

    Sections are sorted in ascending byte order and their leaves by `doc_id`, both nulls first, with ties broken by
    leaf hash. Every row becomes a leaf, including duplicates, and null and empty fields hash differently. A partial
    final group is hashed like any other, but a level's only node is the root itself, so a single-row dataset has an
    empty proof. Columns outside `fields` are ignored. `note` is a small per-row value returned alongside the proof.

    Texts are read once and never shuffled. Leaves are ranked across range partitions, so a section is not confined
    to a single task.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2.")
    hashed = docs.select(
        col(section).alias("section"),
        "doc_id",
        leaf_hash([col(name) for name in fields]).alias("leaf"),
        (lit(None).cast("string") if note is None else note).alias("note"),
    )
    ranked, _ = rank_globally(materialize(hashed), ["section", "doc_id", "leaf"])
    # Wrap the section in an array to make the join key null-safe.
    ranked = ranked.withColumn("section", array("section"))
    section_ranges = ranked.groupBy("section").agg(
        F.min("rank").alias("first"), count("*").alias("width")
    )
    trees, n_trees = rank_globally(section_ranges, ["first"])
    trees = trees.selectExpr("section", "first", "width", "rank - 1 AS tree")
    leaves = join_groups(ranked, trees, ["section"], "rank", size="width").selectExpr(
        "tree", "rank - first AS index", "width", "leaf AS hash", "doc_id", "note"
    )

    section_levels, section_roots = _build_merkle_levels(
        leaves, trees.agg(F.max("width")).first()[0] or 0, fanout
    )
    subroots = section_roots.selectExpr(
        "0L AS tree", "tree AS index", f"{n_trees}L AS width", "hash"
    )
    upper_levels, root_node = _build_merkle_levels(subroots, n_trees, fanout)
    root = root_node.agg(F.max("hash")).first()[0]

    root_proof = root_node.selectExpr(
        "tree", "hash AS top", f"CAST(array() AS {PROOF_TYPE}) AS proof"
    )
    subroot_proofs = _attach_proofs(
        subroots, upper_levels, root_proof, fanout
    ).selectExpr("index AS tree", "hash AS top", "proof")
    proofs = _attach_proofs(leaves, section_levels, subroot_proofs, fanout).withColumn(
        "root", lit(root).cast("string")
    )
    sections = trees.join(section_roots.drop("width"), "tree")
    return Manifest(
        root,
        sections.selectExpr(
            "section[0] AS section", "width AS n_rows", "hash AS subroot"
        ),
        proofs.selectExpr(
            "doc_id", "hash AS leaf", "top AS subroot", "root", "note", "proof"
        ),
    )


def audit(
    docs: DataFrame,
    proofs: DataFrame,
    root: str | None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify a dataset against stored `proofs`, trusting only `root`, and return a `status` for each `doc_id`.

    The status is 'intact', 'missing' (not in the dataset), 'unlisted' (not in the manifest) or 'altered' (the id has
    both missing and unlisted rows). Proofs that do not match the root are ignored. Duplicate rows must occur equally
    often on both sides, and a null id is treated like any other. If both inputs are empty, so is the result.

    This does not detect a row that was dropped or duplicated together with its proof. To verify completeness, run
    `build_manifest` on the dataset and compare the roots.
    """
    actual = docs.select(
        "doc_id",
        leaf_hash([col(name) for name in fields]).alias("leaf"),
        lit(1).alias("weight"),
    )
    expected = proofs.filter(
        compute_root_from_proof(col("leaf"), col("proof")) == root
    ).selectExpr("doc_id", "leaf", "-1")
    count_diffs = (
        actual.union(expected)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("weight").alias("surplus"))
    )
    status_sql = """CASE
        WHEN min(surplus) < 0 AND max(surplus) > 0 THEN 'altered'
        WHEN min(surplus) < 0 THEN 'missing'
        WHEN max(surplus) > 0 THEN 'unlisted'
        ELSE 'intact'
    END"""
    return count_diffs.groupBy("doc_id").agg(expr(status_sql).alias("status"))
