"""File utilities for jobs, supporting any file system Spark can read."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pricelever.workspace import session_option

# Spark writes this marker to a directory once all output files are committed.
SUCCESS_MARKER = "_SUCCESS"
_READ_BUFFER_BYTES = 2**20
_OPEN_COST_OPTION = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 128 * 2**10


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme and root that Spark would use."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in `path` so that Spark reads it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the success marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the success marker to `directory`, creating the directory if needed."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{directory}/{SUCCESS_MARKER}")
    filesystem.createNewFile(marker)


def list_complete_subfolders(
    spark: SparkSession, directory: str, depth: int = 1
) -> list[str]:
    """Return the sorted relative paths of the completed subdirectories `depth` levels below `directory`."""
    filesystem, pattern = _resolve_hadoop_path(
        spark, f"{literal(directory)}/{'*/' * depth}{SUCCESS_MARKER}"
    )
    markers = [
        marker.getPath().toString() for marker in filesystem.globStatus(pattern) or []
    ]
    return sorted("/".join(marker.split("/")[-depth - 1 : -1]) for marker in markers)


def new_attempt_name(sequence_number: int) -> str:
    """Return a unique directory name for an attempt at a numbered write, so that retries need no cleanup."""
    return f"{sequence_number:012d}.{uuid.uuid4().hex[:8]}"


def parse_folder_number(name: str) -> int:
    """Parse the numeric prefix of a directory name."""
    return int(name.partition(".")[0])


def list_complete_attempts(spark: SparkSession, directory: str) -> dict[int, str]:
    """Map each sequence number, in ascending order, to one completed subdirectory's name, ignoring all others."""
    names = [
        name
        for name in list_complete_subfolders(spark, directory)
        if name.partition(".")[0].isdecimal()
    ]
    return dict(sorted((parse_folder_number(name), name) for name in names))


def url_to_path(url: str) -> str:
    """Convert a percent-encoded file URL reported by Spark to a path."""
    return unquote(re.sub(r"^(\w+):///", r"\1:/", url))


def url_to_path_expr(url_expr: str) -> str:
    """Return the SQL expression equivalent of `url_to_path`."""
    return rf"url_decode(replace(regexp_replace({url_expr}, r'^(\w+):///', '$1:/'), '+', '%2B'))"


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans pack up to about a thousand small files into each partition.

    By default Spark counts every file as at least 4 MiB, so it starts a task per 32 files however small they are. An
    open cost already set on the session takes precedence. The setting also changes the split boundaries of large
    files, so open extracts and read their records within the same block.
    """
    return session_option(
        spark,
        _OPEN_COST_OPTION,
        spark.conf.get(_OPEN_COST_OPTION, str(_OPEN_COST_BYTES)),
    )


def count_listed_files(listing_df: DataFrame) -> int:
    """Count a scan's input files, including zero-byte files, which produce no rows."""
    return len(listing_df._jdf.inputFiles())


def list_zero_byte_files(listing_df: DataFrame) -> DataFrame:
    """Return the `path` of each file that a binary scan lists but produces no row for.

    The scan's file index is converted to a Dataset inside the JVM, which avoids listing the files again or
    transferring paths to Python.
    """
    spark = listing_df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing_df._jdf.inputFiles()
    )
    file_index = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return (
        DataFrame(file_index.toDF(), spark)
        .selectExpr(f"{url_to_path_expr('value')} AS path")
        .join(listing_df, "path", "left_anti")
    )


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def arrow_can_open(path: str) -> bool:
    """Return whether `resolve_arrow_path` supports a fully qualified path. Hadoop supports more file systems."""
    try:
        resolve_arrow_path(path)
    except (OSError, ValueError):
        return False
    return True


def prepare_file_sources(
    listing_df: DataFrame, directory: str, held_bytes: int
) -> DataFrame:
    """Select `path` and `content` from a binary scan of `directory`, as input for `iter_file_streams`.

    Files larger than `held_bytes` get null content if a task can open them directly. On other storage they are also
    loaded into memory, subject to Spark's 2 GiB limit.
    """
    if not arrow_can_open(qualify_path(listing_df.sparkSession, directory)):
        return listing_df.select("path", "content")
    fits_in_memory = f"_metadata.file_size <= {held_bytes}"
    deferred_df = listing_df.filter(f"NOT {fits_in_memory}").selectExpr(
        "path", "binary(NULL)"
    )
    return (
        listing_df.filter(fits_in_memory).select("path", "content").union(deferred_df)
    )


class _LenientSeekReader(io.BufferedReader):
    """A PyArrow file reader that, like `BytesIO`, tolerates seeks past EOF and end-relative seeks before the start."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        size = self.raw.size()
        targets = {
            io.SEEK_SET: offset,
            io.SEEK_CUR: self.tell() + offset,
            io.SEEK_END: max(size + offset, 0),
        }
        return super().seek(min(targets[whence], size))


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the path and a seekable stream for each file from `prepare_file_sources`. Runs on executors."""
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            if content.is_valid:
                yield path, io.BytesIO(content.as_py())
            else:
                filesystem, arrow_path = resolve_arrow_path(path)
                with _LenientSeekReader(
                    filesystem.open_input_file(arrow_path), _READ_BUFFER_BYTES
                ) as stream:
                    yield path, stream
