"""Test the Merkle manifest against a pure Python reference implementation."""

import hashlib
import itertools
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, sha2, when

from pricelever.llm import manifest, queries
from pricelever.operators.skew import HOT_ROWS_OPTION
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, edge_case_rows

METADATA_SCHEMA = "lang STRING, source STRING, n_chars BIGINT"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves, fanout):
    """Return the root hash and the sibling hashes in each leaf's inclusion proof."""
    nodes = [(leaf, [index]) for index, leaf in enumerate(leaves)]
    siblings = [[] for _ in leaves]
    while len(nodes) > 1:
        groups = list(itertools.batched(nodes, fanout))
        for group in groups:
            for current_slot, (_, leaf_indices) in enumerate(group):
                for index in leaf_indices:
                    siblings[index] += [
                        node
                        for slot, (node, _) in enumerate(group)
                        if slot != current_slot
                    ]
        nodes = [
            (
                digest(*(node for node, _ in group)),
                [index for _, leaf_indices in group for index in leaf_indices],
            )
            for group in groups
        ]
    return nodes[0][0], siblings


def brute_force(rows, fanout=8):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(*row),
        )

    sections = [
        list(section_rows)
        for _, section_rows in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row[2]
        )
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(*row) for row in section_rows], fanout)
        for section_rows in sections
    ]
    root, section_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return Counter(
        (
            row[0],
            compute_leaf_hash(*row),
            subroot,
            root,
            digest(*leaf_proof, *section_proof),
        )
        for section_rows, (subroot, leaf_proofs), section_proof in zip(
            sections, trees, section_proofs, strict=True
        )
        for row, leaf_proof in zip(section_rows, leaf_proofs, strict=True)
    )


def assert_manifest_matches_reference(spark, rows, fanout):
    built_manifest = manifest.build_manifest(
        make_documents_df(spark, rows, METADATA_SCHEMA), fanout=fanout
    )
    proof = col("proof")
    digests = sha2(
        manifest.concat_sibling_hashes(proof), 256
    ), manifest.compute_root_from_proof(col("leaf"), proof)
    actual = built_manifest.proofs.select(
        "doc_id", "leaf", "subroot", "root", *digests
    ).collect()
    assert Counter(tuple(row)[:-1] for row in actual) == brute_force(rows, fanout)
    assert {row[-1] for row in actual} == {built_manifest.root}
    assert {
        row.section: row.n_rows for row in built_manifest.sections.collect()
    } == Counter(row[2] for row in rows)


def test_manifest_matches_reference_across_section_sizes_and_edge_cases(
    spark, both_joins, with_options
):
    with_options({HOT_ROWS_OPTION: "20"})
    sizes = {
        None: 2,
        "": 1,
        "en": 65,
        "de": 64,
        "é": 9,
        "\uffff": 8,
        "😀": 7,
        "Z": 1,
        "z": 17,
        "zz": 3,
    }
    ids = itertools.count(-20)
    rows = [
        (next(ids), f"text {i}", lang, None, i)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    rows += [(doc_id, text, "z", "wéb", None) for doc_id, text in edge_case_rows()]
    rows += [
        (None,) * 5,
        (None, "no id", "é", "-", 0),
        *[(5, "same id", "en", "", -1)] * 2,
    ]
    assert_manifest_matches_reference(spark, rows[::-1], 8)


@pytest.mark.parametrize(("count", "fanout"), [(1, 8), (5, 2)])
def test_single_section_manifest_matches_reference(spark, count, fanout):
    assert_manifest_matches_reference(
        spark, [(i, "text", "en", "web", 4) for i in range(count)], fanout
    )


def test_empty_table_has_no_root(spark):
    built_manifest = manifest.build_manifest(
        make_documents_df(spark, [], METADATA_SCHEMA)
    )
    assert built_manifest.root is None and built_manifest.proofs.isEmpty()


def test_only_altered_documents_fail_verification(spark, medium_dir):
    rows = (
        queries.read(spark, medium_dir, "documents")
        .select("doc_id", "text", "lang", "source", "n_chars")
        .collect()
    )
    actual = queries.manifest_audit(spark, medium_dir).collect()
    assert Counter(tuple(row)[:5] for row in actual) == brute_force(rows)
    sampled_rows = [
        row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 3 == 0
    ]
    altered_ids = {
        row.doc_id
        for row in sampled_rows
        if row.text.encode().lower() != row.text.encode()
    }
    assert (
        altered_ids
        and {row.doc_id for row in actual if not row.verified} == altered_ids
    )


def test_audit_checks_copy_against_stored_proofs(spark, tmp_path):
    fields = ["doc_id", "text"]
    rows = [
        (None, None),
        (1, "ka"),
        (1, "ka"),
        (2, "lo"),
        (3, "mi"),
        (4, "ra"),
        (5, ""),
    ]
    built_manifest = manifest.build_manifest(
        make_documents_df(spark, rows), fields, section="label"
    )
    # Forge the leaf hash in document 4's proof to match its altered text.
    forged_leaf = when(
        col("doc_id") == 4, manifest.leaf_hash([lit(4), lit("RA")])
    ).otherwise(col("leaf"))
    built_manifest.proofs.withColumn("leaf", forged_leaf).write.parquet(
        f"{tmp_path}/proofs"
    )

    copy_df = make_documents_df(
        spark, [(None, None), (1, "ka"), (2, "lo"), (4, "RA"), (5, None), (6, "tu")]
    )
    audit_df = manifest.audit(
        copy_df, spark.read.parquet(f"{tmp_path}/proofs"), built_manifest.root, fields
    )
    statuses = [
        "intact",
        "missing",
        "intact",
        "missing",
        "unlisted",
        "altered",
        "unlisted",
    ]
    assert dict(audit_df.collect()) == dict(
        zip([None, *range(1, 7)], statuses, strict=True)
    )


def test_read_returns_latest_complete_manifest(spark, tmp_path):
    manifest_dir = f"{tmp_path}/manifest [1]"
    with pytest.raises(FileNotFoundError, match="no manifest"):
        manifest.Manifest.read(spark, manifest_dir)
    for count in (0, 20):
        rows = [(i, "text", [None, "en"][i % 2], "web", 4) for i in range(count)]
        built_manifest = manifest.build_manifest(
            make_documents_df(spark, rows, METADATA_SCHEMA)
        )
        built_manifest.write(manifest_dir)
        assert manifest.Manifest.read(spark, manifest_dir).root == built_manifest.root
    failing_df = built_manifest.sections.withColumn(
        "subroot", expr("string(raise_error('stopped halfway'))")
    )
    with pytest.raises(Exception, match="stopped halfway"):
        manifest.Manifest(
            "another root", failing_df, built_manifest.proofs.limit(1)
        ).write(manifest_dir)
    stored_manifest = manifest.Manifest.read(spark, manifest_dir)
    assert stored_manifest.root == built_manifest.root
    assert_same_rows(stored_manifest.sections, built_manifest.sections)
    assert_same_rows(stored_manifest.proofs, built_manifest.proofs)
