"""SHA-256 digests of input files, for provenance and duplicate detection."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import StringType

from pricelever.functions.formulas import to_aliased_columns
from pricelever.operators.cards import UNKNOWN_DIGEST
from pricelever.operators.skew import salted_join
from pricelever.sources import files
from pricelever.sources.csv_grammar import BYTE_ORDER_MARK
from pricelever.sources.extracts import (
    Extracts,
    compression_format_expr,
    get_whole_file_bytes,
)
from pricelever.workspace import materialize, session_option

_EMPTY_DIGEST_EXPR = "sha2('', 256)"


def fingerprint_archive(archive_df: DataFrame) -> DataFrame:
    """Return each archived extract's size and digest, and the ID of the first file with identical content."""
    digests_df = materialize(
        archive_df.select(
            "file_id",
            "file_name",
            *to_aliased_columns(
                n_bytes="bigint(octet_length(csv_text))",
                sha256=f"coalesce(sha2(csv_text, 256), '{UNKNOWN_DIGEST}')",
            ),
        )
    )
    digest_stats_df = digests_df.groupBy("sha256").agg(
        *to_aliased_columns(
            n="count(*)", first_file_id="min(nvl2(n_bytes, file_id, NULL))"
        )
    )
    joined_df = salted_join(
        digests_df, materialize(digest_stats_df), ["sha256"], salt="file_id"
    )
    return joined_df.select(*digests_df.columns, "first_file_id")


def _compute_streaming_digests(paths: pd.Series) -> pd.Series:
    def hash_file(path: str) -> str:
        filesystem, arrow_path = files.resolve_arrow_path(path)
        with filesystem.open_input_stream(arrow_path, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    return paths.map(hash_file)


def _digest_line_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash files from their lines, using the file size to restore any BOM or final newline the text source dropped."""
    bom = BYTE_ORDER_MARK.encode()
    single_file_batches = (
        batch.filter(pc.equal(batch["url"], url))
        for batch in batches
        for url in batch["url"].unique()
    )
    for (url, remaining_bytes), chunks in itertools.groupby(
        single_file_batches,
        lambda batch: (batch["url"][0].as_py(), batch["size"][0].as_py()),
    ):
        hash_without_bom = hashlib.sha256()
        hash_with_bom = hashlib.sha256(bom)
        for index, chunk in enumerate(chunks):
            content = b"\n" * (index > 0) + b"\n".join(chunk["line"].to_pylist())
            hash_without_bom.update(content)
            hash_with_bom.update(content)
            remaining_bytes -= len(content)
        digest = hash_with_bom if remaining_bytes >= len(bom) else hash_without_bom
        digest.update(b"\n" * (remaining_bytes % len(bom)))
        yield pa.record_batch(
            {"path": [files.url_to_path(url)], "sha256": [digest.hexdigest()]}
        )


def _compute_digests_from_lines(
    listing_df: DataFrame, path: str, predicate: str, recursive: bool
) -> DataFrame:
    spark = listing_df.sparkSession
    scan_df = spark.read.text(
        files.literal(path), lineSep="\n", recursiveFileLookup=recursive
    ).filter(predicate)
    lines_df = scan_df.select(
        *to_aliased_columns(
            url="_metadata.file_path", size="_metadata.file_size", line="binary(value)"
        )
    )
    # Hashing is sequential, so a file must not be split across partitions.
    max_file_bytes = str(
        listing_df.filter(predicate).selectExpr("coalesce(max(length), 1)").first()[0]
    )
    with (
        session_option(spark, "spark.sql.files.maxPartitionBytes", max_file_bytes),
        session_option(spark, "spark.sql.files.openCostInBytes", max_file_bytes),
    ):
        return materialize(
            lines_df.mapInArrow(_digest_line_batches, "path STRING, sha256 STRING")
        )


def _compute_nonempty_file_digests(
    listing_df: DataFrame, path: str, recursive: bool = False
) -> DataFrame:
    """Compute the `sha256` of each file in a binary scan of `path`.

    Large files are streamed in constant memory by PyArrow or, on storage it cannot open, by Spark's text source. The
    text source would decompress compressed files, so on such storage they are loaded into memory instead, subject to
    Spark's 2 GiB limit.
    """
    spark = listing_df.sparkSession
    is_large = f"_metadata.file_size > {get_whole_file_bytes(spark)}"
    if files.arrow_can_open(files.qualify_path(spark, path)):
        large_digests_df = listing_df.filter(is_large).select(
            "path", pandas_udf(_compute_streaming_digests, StringType())("path")
        )
    else:
        is_large += f" AND {compression_format_expr('_metadata.file_name')} = 'none'"
        large_digests_df = _compute_digests_from_lines(
            listing_df, path, is_large, recursive
        )
    return (
        listing_df.filter(f"NOT ({is_large})")
        .select("path", *to_aliased_columns(sha256="sha2(content, 256)"))
        .union(large_digests_df)
    )


def fill_missing_digests(
    files_df: DataFrame, extracts: Extracts, path: str
) -> DataFrame:
    """Fill in null digests in a materialized DataFrame of `file`, `status` and `sha256` for the extracts at `path`.

    Most digests are computed during parsing. The parser never sees a streamed file's raw bytes, so it is read again.
    """
    if extracts.streamed is None:
        return files_df
    digests_df = _compute_nonempty_file_digests(
        extracts.streamed, path, extracts.nested
    ).withColumnRenamed("path", "file")
    return materialize(
        files_df.filter("sha256 IS NOT NULL").unionByName(
            files_df.drop("sha256").join(digests_df, "file")
        )
    )


def combine_digests(digests_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine file digests into one `sha256`, overall or per key. A single file keeps its own digest.

    The result is independent of file names and order. Digests are first aggregated into 65,536 buckets by their first
    two bytes, so that no task has to collect them all.
    """
    combined_digest_expr = "sha2(array_join(sort_array(collect_list(sha256)), ''), 256)"
    aggregations = to_aliased_columns(
        sha256=f"if(count(*) > 1, {combined_digest_expr}, max(sha256))"
    )
    return (
        digests_df.groupBy(*keys, expr("left(sha256, 4)"))
        .agg(*aggregations)
        .groupBy(*keys)
        .agg(*aggregations)
    )


def compute_source_digest(spark: SparkSession, path: str) -> str:
    """Return the combined digest of a file or of the files in a directory, or 'unknown' if there are none."""
    if not files.exists(spark, path):
        return UNKNOWN_DIGEST
    listing_df = spark.read.format("binaryFile").load(path)
    nonempty_digests_df = materialize(
        _compute_nonempty_file_digests(listing_df, path).select("sha256")
    )
    zero_byte_digests_df = spark.range(
        files.count_listed_files(listing_df) - nonempty_digests_df.count(),
        numPartitions=1,
    ).selectExpr(_EMPTY_DIGEST_EXPR)
    return (
        combine_digests(nonempty_digests_df.union(zero_byte_digests_df)).first()[0]
        or UNKNOWN_DIGEST
    )
