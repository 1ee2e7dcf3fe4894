"""Readers for CSV extracts in which each file has its own header.

Spark's CSV source assumes one column order for all files, cannot distinguish records with too few fields from those
with too many, and does not split files with quoted line breaks. This module instead parses records and fields with
regular expressions, inside the JVM and without a shuffle. Small uncompressed files and those handled by `small_packed`
are parsed whole. All others are *streamed*: Spark's text source reads them line by line, and `csv_lines` groups the
lines into small chunks. Each member of a container such as a zip archive (see `containers`) is treated as a file.

The readers return *records*: one row per data record, plus one *listing* row per file with a null `outcome`.
In addition to `file` and the four raw string columns, each row has:

- `status`: the file's status, one of 'missing', 'empty', 'bad_header', 'ok' or, in Structured Streaming, 'damaged';
- `n_columns` and `has_category`: header metadata, set for 'ok' files;
- `outcome`: 'accepted', or 'overlong' if the record has more fields than the header;
- `sha256`: the digest of the file's bytes, set on the listing row of a file that was not streamed.
"""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col

from pricelever.functions.formulas import (
    add_derived_columns,
    to_aliased_columns,
    evaluate_once,
)
from pricelever.operators.cleaning import IS_CLEAN, REQUIRED_COLUMNS, coerce_numeric
from pricelever.settings import STANDARD_COLUMNS, Columns
from pricelever.sources import containers, csv_lines, files, small_packed
from pricelever.sources.csv_grammar import (
    BYTE_ORDER_MARK,
    FIELD_PATTERN,
    RECORD_PATTERN,
)
from pricelever.workspace import materialize

# Missing-value markers used by pandas and spreadsheet exports.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
PANEL_COLUMNS = ("product", "category", "price", "demand")

WHOLE_FILE_OPTION = "spark.pricelever.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# File extensions that Spark decompresses automatically, mapped to their compression formats.
_COMPRESSIONS = {"gz": "gzip", "bz2": "bzip2", "zst": "zstd"} | {
    name: name for name in ("gzip", "zstd", "deflate", "lz4", "snappy")
}
_COMPRESSED_FILE_PATTERN = rf"\.({'|'.join(_COMPRESSIONS)})$"
_CONTAINER_FILE_PATTERN = f"{containers.CONTAINER_EXTENSION_PATTERN}$"
# A bzip2 stream starts with these magic bytes and ends with this 48-bit marker, a 32-bit checksum and padding.
_BZIP2_START = b"BZh"
_BZIP2_END = 0x177245385090
_BZIP2_END_BYTES = 11


class DamagedExtractError(ValueError):
    """Raised when a compressed file cannot be decompressed."""

    def __init__(self, path: str):
        super().__init__(f"The compressed extract {path} is damaged.")
        self.path = path


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a file that a task may load into memory."""
    return int(spark.conf.get(WHOLE_FILE_OPTION, str(DEFAULT_WHOLE_FILE_BYTES)))


def compression_format_expr(file_expr: str) -> str:
    """Return a SQL expression for the compression format implied by a file's extension, or 'none'."""
    formats = _COMPRESSIONS | {"zip": "zip", "xz": "xz", "tgz": "gzip"}
    map_entries = ", ".join(
        f"'{extension}', '{name}'" for extension, name in formats.items()
    )
    return (
        f"coalesce(map({map_entries})[substring_index({file_expr}, '.', -1)], 'none')"
    )


def _split_fields_expr(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), r',({FIELD_PATTERN})', 1)"


def _unquote_expr(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def _with_header_layout(extracts_df: DataFrame, columns: Columns) -> DataFrame:
    """Derive each file's column positions and status from its `header` (null if the file is missing, '' if empty)."""
    names_expr = evaluate_once(
        f"transform({_split_fields_expr('header')}, name -> {_unquote_expr('name')})"
    )
    layout_df = add_derived_columns(extracts_df, names=names_expr).withColumns(
        {
            f"{column}_at": array_position("names", source) - 1
            for column, source in asdict(columns).items()
        }
    )
    return add_derived_columns(
        layout_df,
        status=f"""CASE
            WHEN header IS NULL THEN 'missing'
            WHEN header = '' THEN 'empty'
            WHEN least({", ".join(f"{column}_at" for column in REQUIRED_COLUMNS)}) < 0 THEN 'bad_header'
            ELSE 'ok'
        END""",
        n_columns="if(status = 'ok', size(names), NULL)",
        has_category="if(status = 'ok', category_at >= 0, NULL)",
    )


def _extract_panel_columns(records_df: DataFrame) -> DataFrame:
    """Extract the panel columns from each `record` using its file's header layout."""
    null_literals = ", ".join(f"'{value}'" for value in MISSING_VALUES)
    fields_df = add_derived_columns(
        add_derived_columns(
            records_df, fields=evaluate_once(_split_fields_expr("record"))
        ),
        **{
            f"{column}_text": _unquote_expr(f"get(fields, int({column}_at))")
            for column in PANEL_COLUMNS
        },
    )
    return fields_df.select(
        "file",
        "status",
        "n_columns",
        "has_category",
        *to_aliased_columns(
            sha256="nvl2(fields, NULL, sha256)",
            outcome="nvl2(fields, if(size(fields) > n_columns, 'overlong', 'accepted'), NULL)",
            **{
                column: f"if({column}_text IN ({null_literals}), NULL, {column}_text)"
                for column in PANEL_COLUMNS
            },
        ),
    )


def _parse_records(texts_df: DataFrame, columns: Columns) -> DataFrame:
    """Parse the output of `_read_whole_files` and `_read_streamed_files` into records.

    Continuation chunks (`continues` is true) do not emit another listing row for their file.
    """
    header_df = add_derived_columns(
        texts_df,
        header=evaluate_once(f"regexp_extract(csv_text, r'{RECORD_PATTERN}', 0)"),
    )
    lines_expr = (
        f"if(status = 'ok', regexp_extract_all(csv_text, r'{RECORD_PATTERN}', 0), NULL)"
    )
    lines_df = _with_header_layout(header_df, columns).selectExpr(
        "*", f"posexplode_outer({lines_expr}) AS (place, line)"
    )
    return _extract_panel_columns(
        add_derived_columns(
            lines_df.filter("place > 0 OR NOT continues"),
            record="if(place > 0, line, NULL)",
        )
    )


def _strip_bom_expr(content_expr: str) -> str:
    text_expr = f"string({content_expr})"
    return f"if(startswith({text_expr}, '{BYTE_ORDER_MARK}'), substring({text_expr}, 2), {text_expr})"


def _read_whole_files(
    df: DataFrame, file_expr: str, content_expr: str, digest_expr: str | None = None
) -> DataFrame:
    """Select one CSV text per file using the given SQL expressions. The digest defaults to the content's SHA-256."""
    digest_expr = digest_expr or f"sha2({content_expr}, 256)"
    return df.select(
        *to_aliased_columns(
            file=file_expr,
            csv_text=_strip_bom_expr(content_expr),
            continues="false",
            sha256=digest_expr,
        )
    )


def _reassemble_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into CSV text chunks for the files in `files_df`, which has `file` and `sha256` columns."""
    first_chunks_df, continuations_df = csv_lines.reassemble_csv_texts(lines_df)
    file_starts_df = add_derived_columns(
        files_df.join(first_chunks_df, "file", "left").fillna({"csv_text": ""}),
        continues="false",
    )
    return add_derived_columns(
        continuations_df, continues="true", sha256="string(NULL)"
    ).unionByName(file_starts_df)


def _find_truncated_bzip2(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path, stream in files.iter_file_streams(batches):
        magic = stream.read(len(_BZIP2_START))
        stream.seek(-_BZIP2_END_BYTES, os.SEEK_END)
        trailer = int.from_bytes(stream.read(_BZIP2_END_BYTES))
        if magic != _BZIP2_START or all(
            (trailer >> (32 + padding)) % 2**48 != _BZIP2_END for padding in range(8)
        ):
            yield pa.record_batch({"path": [path]})


def _validate_bzip2_markers(listing_df: DataFrame) -> None:
    """Raise `DamagedExtractError` if a bzip2 file lacks its magic bytes or end-of-stream marker.

    Spark validates each block it finds, but treats a file with no blocks as empty. On storage where a task cannot
    seek, only files small enough to load into memory are checked.
    """
    bzip2_df = listing_df.filter("endswith(_metadata.file_name, '.bz2')")
    if not (sample_path := bzip2_df.agg(F.min("path")).first()[0]):
        return
    if not files.arrow_can_open(sample_path):
        bzip2_df = bzip2_df.filter(f"length <= {DEFAULT_WHOLE_FILE_BYTES}")
    sources_df = files.prepare_file_sources(bzip2_df, sample_path, held_bytes=0)
    if (
        corrupt_path := sources_df.mapInArrow(_find_truncated_bzip2, "path STRING")
        .agg(F.min("path"))
        .first()[0]
    ):
        raise DamagedExtractError(corrupt_path)


def _read_streamed_files(listing_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Read the listed files as CSV text chunks, using a text scan of the same files."""
    _validate_bzip2_markers(listing_df)
    try:
        return _reassemble_files(
            listing_df.select(*to_aliased_columns(file="path", sha256="string(NULL)")),
            csv_lines.lines_from_scan(scan_df),
        )
    except Py4JJavaError as error:
        failure_match = re.search(
            r"FAILED_READ_FILE.NO_HINT\] .*? file (\S+)\. ", str(error)
        )
        if failure_match and re.search(_COMPRESSED_FILE_PATTERN, failure_match[1]):
            raise DamagedExtractError(files.url_to_path(failure_match[1])) from error
        raise


def _read_container_members(
    listing_df: DataFrame, directory: str, strict: bool = True
) -> DataFrame:
    """Read the members of the listed containers.

    A corrupt container raises if `strict` is set. Otherwise it yields no members and is reported as a missing file.
    """
    max_bytes = get_whole_file_bytes(listing_df.sparkSession)
    chunks_df = containers.unpack_containers(
        files.prepare_file_sources(listing_df, directory, max_bytes),
        min(max_bytes, containers.CHUNK_BYTES),
    )
    first_corrupt_path, has_split_members = chunks_df.selectExpr(
        "min(nvl2(file, NULL, container))", "max(piece) > 0"
    ).first()
    if first_corrupt_path and strict:
        raise DamagedExtractError(first_corrupt_path)
    corrupt_df = chunks_df.filter(
        "file IS NULL" if first_corrupt_path else "false"
    ).select("container")
    chunks_df = chunks_df.join(corrupt_df, "container", "left_anti")

    is_single_chunk = "piece = 0 AND sha256 IS NOT NULL"
    texts_df = _read_whole_files(
        chunks_df.filter(is_single_chunk), "file", "content"
    ).union(_read_whole_files(corrupt_df, "container", "binary(NULL)"))
    if not has_split_members:
        return texts_df
    split_df = add_derived_columns(
        chunks_df.filter(f"NOT ({is_single_chunk})"),
        text=f"if(piece = 0, {_strip_bom_expr('content')}, string(content))",
    )
    return texts_df.union(
        _reassemble_files(
            split_df.filter("sha256 IS NOT NULL").select("file", "sha256"),
            csv_lines.lines_from_chunks(split_df),
        )
    )


def _decompress_small_files(listing_df: DataFrame) -> tuple[DataFrame, str | None]:
    """Decompress small files, returning their CSV texts and a predicate for any that must be streamed instead.

    Files fall back to streaming if they appear corrupt or exceed the in-memory size limit when decompressed. The
    predicate selects them by file size range, which avoids collecting a list of paths.
    """
    decompressed_df = small_packed.decompress_files(
        listing_df, get_whole_file_bytes(listing_df.sparkSession)
    )
    min_size, max_size = (
        decompressed_df.filter("content IS NULL")
        .selectExpr("min(length)", "max(length)")
        .first()
    )
    fallback_predicate = None
    if min_size is not None:
        decompressed_df = decompressed_df.filter(
            f"length NOT BETWEEN {min_size} AND {max_size}"
        )
        fallback_predicate = f"_metadata.file_size BETWEEN {min_size} AND {max_size}"
    return (
        _read_whole_files(decompressed_df, "path", "content", "sha256"),
        fallback_predicate,
    )


def _is_small_plain_file_expr(
    spark: SparkSession,
    name_col: str = "_metadata.file_name",
    size_col: str = "_metadata.file_size",
) -> str:
    """Return a SQL predicate matching uncompressed files small enough to parse whole.

    When it uses a scan's metadata columns, Spark prunes files before opening any.
    """
    return f"({size_col} <= {get_whole_file_bytes(spark)} AND NOT {name_col} RLIKE r'{_COMPRESSED_FILE_PATTERN}|{_CONTAINER_FILE_PATTERN}')"


def parse_texts(texts_df: DataFrame, columns: Columns = STANDARD_COLUMNS) -> DataFrame:
    """Parse extracts stored as rows of `file` and `csv_text` into records."""
    return _parse_records(_read_whole_files(texts_df, "file", "csv_text"), columns)


@dataclass(frozen=True)
class Extracts:
    """The parsed `records` of the files at a path, plus a binary scan of the `streamed` files, if any."""

    records: DataFrame
    streamed: DataFrame | None
    nested: bool

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        columns: Columns = STANDARD_COLUMNS,
        nested: bool = False,
    ) -> Self:
        """Load one CSV file or all files in a directory, recursively if `nested` is set.

        Files are decompressed based on their extension. A corrupt file raises `DamagedExtractError` eagerly.
        """
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There are no CSV extracts at {path}.")
        listing_df = spark.read.load(
            files.literal(path), "binaryFile", recursiveFileLookup=nested
        )
        is_small_plain = _is_small_plain_file_expr(spark)
        is_container = f"_metadata.file_name RLIKE r'{_CONTAINER_FILE_PATTERN}'"
        is_small_compressed = f"""(NOT {is_container} AND _metadata.file_name RLIKE r'{small_packed.COMPRESSED_EXTENSION_PATTERN}$'
            AND _metadata.file_size <= {small_packed.MAX_COMPRESSED_BYTES})"""
        is_streamed = (
            f"NOT ({is_small_plain} OR {is_container} OR {is_small_compressed})"
        )
        count_exprs = [
            f"count_if({predicate})"
            for predicate in ("true", is_streamed, is_container, is_small_compressed)
        ]
        texts_df = _read_whole_files(
            listing_df.filter(is_small_plain), "path", "content"
        )
        streamed_df = None
        fallback_predicate = None
        n_nonempty, n_streamed, n_containers, n_small_compressed = (
            listing_df.selectExpr(*count_exprs).first()
        )
        if n_containers:
            texts_df = texts_df.union(
                _read_container_members(listing_df.filter(is_container), path)
            )
        if n_small_compressed:
            decompressed_df, fallback_predicate = _decompress_small_files(
                listing_df.filter(is_small_compressed)
            )
            texts_df = texts_df.union(decompressed_df)
        if fallback_predicate:
            is_streamed += f" OR ({is_small_compressed} AND {fallback_predicate})"
        if n_streamed or fallback_predicate:
            streamed_df = listing_df.filter(is_streamed)
            scan_df = spark.read.text(
                files.literal(path), lineSep="\n", recursiveFileLookup=nested
            )
            texts_df = texts_df.union(
                _read_streamed_files(streamed_df, scan_df.filter(is_streamed))
            )
        if files.count_listed_files(listing_df) > n_nonempty:
            texts_df = texts_df.union(
                _read_whole_files(files.list_zero_byte_files(listing_df), "path", "''")
            )
        return cls(_parse_records(texts_df, columns), streamed_df, nested)


def read_extracts(
    spark: SparkSession, path: str, columns: Columns = STANDARD_COLUMNS
) -> DataFrame:
    """Read records from one CSV file or all files in a directory, whether plain, compressed or in containers."""
    return Extracts.at(spark, path, columns).records


def read_extract_stream(
    spark: SparkSession, directory: str, batch_bytes: int
) -> DataFrame:
    """Stream the `path`, `length` and `content` of new extracts. Only small uncompressed files have `content` set."""
    # By default, the file source ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.format("binaryFile").options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    listing_df = reader.load(directory, schema=_FILE_SCHEMA)
    is_small_plain = _is_small_plain_file_expr(spark, "path", "length")
    deferred_df = listing_df.filter(f"NOT {is_small_plain}").selectExpr(
        "path", "length", "binary(NULL)"
    )
    return (
        listing_df.filter(is_small_plain)
        .select("path", "length", "content")
        .union(deferred_df)
    )


def list_zero_byte_extracts(spark: SparkSession, directory: str) -> DataFrame:
    """Return listing rows for the zero-byte files in a directory, which `read_extract_stream` skips."""
    listing_df = spark.read.load(directory, "binaryFile")
    return _parse_records(
        _read_whole_files(
            materialize(files.list_zero_byte_files(listing_df)), "path", "''"
        ),
        STANDARD_COLUMNS,
    )


def parse_extract_batch(
    batch_df: DataFrame, columns: Columns = STANDARD_COLUMNS
) -> DataFrame:
    """Parse one micro-batch from `read_extract_stream`. Files that fail to decompress get the status 'damaged'."""
    # Rebalance so that many small extracts do not produce as many small tasks and output files.
    spark, batch_df = batch_df.sparkSession, materialize(
        batch_df.hint("rebalance", "path")
    )
    texts_df = _read_whole_files(
        batch_df.filter("content IS NOT NULL"), "path", "content"
    )
    corrupt_paths = set()
    deferred_paths = {
        row.path for row in batch_df.filter("content IS NULL").select("path").collect()
    }
    if container_paths := sorted(
        path for path in deferred_paths if re.search(_CONTAINER_FILE_PATTERN, path)
    ):
        listing_df = spark.read.load(
            list(map(files.literal, container_paths)), "binaryFile"
        )
        texts_df, deferred_paths = texts_df.union(
            _read_container_members(listing_df, container_paths[0], strict=False)
        ), deferred_paths.difference(container_paths)
    while paths := sorted(map(files.literal, deferred_paths - corrupt_paths)):
        try:
            texts_df = texts_df.union(
                _read_streamed_files(
                    spark.read.load(paths, "binaryFile"),
                    spark.read.text(paths, lineSep="\n"),
                )
            )
            break
        except DamagedExtractError as error:
            if error.path not in deferred_paths - corrupt_paths:
                raise
            corrupt_paths.add(error.path)
    corrupt_df = _read_whole_files(
        batch_df.filter(col("path").isin(corrupt_paths)), "path", "content"
    )
    return _parse_records(texts_df.union(corrupt_df), columns).replace(
        "missing", "damaged", "status"
    )


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the raw panel: `file` and the untrimmed string values of every accepted record."""
    return records_df.filter("outcome = 'accepted'").select("file", *PANEL_COLUMNS)


def audit_files(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status and its counts of accepted, overlong and clean records."""
    count_predicates = {
        "n_records": "outcome = 'accepted'",
        "n_overlong": "outcome = 'overlong'",
        "n_clean": f"outcome = 'accepted' AND {IS_CLEAN}",
    }
    return (
        coerce_numeric(records_df)
        .groupBy("file", "status", "n_columns", "has_category")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"if(status = 'ok', count_if({predicate}), NULL)"
                    for name, predicate in count_predicates.items()
                }
            )
        )
    )


def get_rejections(records_df: DataFrame) -> DataFrame:
    """Return one row per unusable file and per overlong record, with the rejection `reason`."""
    rejected_df = records_df.filter("status != 'ok' OR outcome = 'overlong'")
    return rejected_df.select(
        "file", *to_aliased_columns(reason="coalesce(outcome, status)"), *PANEL_COLUMNS
    )
