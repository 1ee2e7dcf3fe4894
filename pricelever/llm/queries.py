"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    sha2,
    size,
    transform,
    when,
)

from pricelever.llm import alignment, language, manifest, quality, secret_scan
from pricelever.llm.contamination import find_overlap
from pricelever.llm.encoders import read_tokenizer
from pricelever.llm.frames import ascii_lower, configure_arrow_batch_size
from pricelever.llm.likelihood import score_texts
from pricelever.llm.lines import remove_duplicate_lines
from pricelever.llm.near_duplicates import group_near_duplicates
from pricelever.llm.neighbours import nearest_neighbours
from pricelever.llm.pieces import DEFAULT_MODEL, load_vocabulary
from pricelever.llm.repeats import remove_repeats
from pricelever.llm.segmentation import sample_segmentations
from pricelever.llm.similar_vectors import group_similar_vectors
from pricelever.sources.tables import table_path

QUERY_ID_STEP = 100
MIN_QUALITY = 0.3
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session's Arrow batch size and read `documents`, `labels`, `benchmark` or `embeddings`."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = language.identify_language(
        col("text"), language.fit(docs.filter(~held_out))
    )
    return docs.select("doc_id", held_out.alias("held_out"), inline(array(prediction)))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-tree weighting model trained on four fifths of the documents."""
    held_out = _in_fold(1, 5)
    scores = score_texts(read(spark, data_dir, "documents"), learn_from=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample three segmentations per document and check that each decodes back to the original text."""
    return sample_segmentations(
        read(spark, data_dir, "documents"), load_vocabulary(model_file)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and report what remains of each document."""
    return remove_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = remove_duplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("bigint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matching benchmark items."""
    return find_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels of four fifths of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = quality.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    scores = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality.score(col("text"), model).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets found in each document. Later runs with the same `ledger_dir` scan only new texts."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan(
        read(spark, data_dir, "documents").select("doc_id", "text"), ledger_dir
    ).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    file_a: str = BYTE_LEVEL_MODEL,
    file_b: str = DEFAULT_MODEL,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus frequency of its alignment links."""
    docs = read(spark, data_dir, "documents")
    aligned = alignment.align(
        col("text"), read_tokenizer(file_a), read_tokenizer(file_b)
    )
    summaries = docs.select("doc_id", inline(array(alignment.summarize(aligned))))
    hashed = summaries.withColumn(
        "groups_sha256", expr("if(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    return alignment.with_link_support(hashed).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest and verify each document against it, lower-casing a third of the texts to simulate tampering."""
    audited_text = when(_in_fold(0, 3), ascii_lower(col("text"))).otherwise(col("text"))
    fields = [
        audited_text if name == "text" else col(name)
        for name in manifest.DOCUMENT_FIELDS
    ]
    doc_manifest = manifest.build_manifest(
        read(spark, data_dir, "documents"), note=manifest.leaf_hash(fields)
    )
    return doc_manifest.proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(manifest.concat_sibling_hashes(col("proof")), 256).alias("proof_sha256"),
        manifest.compute_root_from_proof(col("note"), col("proof")).alias(
            "folded_root"
        ),
    ).withColumn("verified", col("folded_root") == col("root"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, keeping the smallest id in each group."""
    return group_similar_vectors(read(spark, data_dir, "embeddings"))
