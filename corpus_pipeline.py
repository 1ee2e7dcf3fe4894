"""Convert raw documents to token ids for training: filter by language, deduplicate, decontaminate and encode.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct

from pricelever.llm import language
from pricelever.llm.contamination import drop_contaminated
from pricelever.llm.frames import configure_arrow_batch_size
from pricelever.llm.lines import remove_duplicate_lines
from pricelever.llm.near_duplicates import drop_near_duplicates
from pricelever.llm.pieces import load_vocabulary
from pricelever.llm.queries import read
from pricelever.llm.segmentation import sample_segmentations
from pricelever.sources import files
from pricelever.workspace import new_work_folder

log = logging.getLogger(__name__)

# Minimum fraction of a text's n-grams that must match a language for the text to be classified as that language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the rows labelled with `lang` and drop texts that match no known language.

    Null texts and texts without letters are dropped. Each row is classified by its text alone, including duplicates
    and rows with a null id or `lang`. If no language can be learned, all texts that contain a letter are kept.
    """
    configure_arrow_batch_size(spark)
    model = language.fit(docs)
    if not model.languages:
        log.warning(
            "No document has both a text and a language, so none is rejected as foreign."
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        language.identify_language(col("text"), model)["score"] >= MIN_LANGUAGE_SCORE
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, update `n_chars` and drop documents left blank as a result.

    Rows with the same id are deduplicated by keeping the greatest text, with ties broken by the greatest JSON
    representation. Rows with a null id or text pass through unchanged.
    """
    configure_arrow_batch_size(spark)
    deduped_df = remove_duplicate_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("given"))
    )
    updated_cols = {"text": col("text"), "n_chars": char_length("text").cast("bigint")}
    return deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    ).select(
        *[
            updated_cols.get(name, col("given")[name]).alias(name)
            for name in docs.columns
        ]
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are connected if the SimHashes of their three-word shingles are within Hamming distance 3. Texts
    without words form one cluster. Duplicate ids are resolved as in `dedup_lines`; rows with a null id pass through.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in passages from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct piece-id segmentations per row. A null or empty text gets one empty segmentation."""
    configure_arrow_batch_size(spark)
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, write each result as Parquet and return the final one.

    Results are written to `output_dir`, or to a new work directory by default. Reusing the directory of an
    interrupted run resumes after its last completed stage, so use a new directory for new input.
    """
    output_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not files.list_complete_subfolders(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(
            files.literal(
                f"{stage_dir}/{files.list_complete_subfolders(spark, stage_dir)[0]}"
            )
        )
    return docs
