"""Read extracts from container formats that Spark does not support: zip and tar archives, and xz files.

Containers are not splittable, so each is unpacked by a single task, which only splits its members at line feeds into
chunks of bounded size. The chunks are then redistributed across the cluster and parsed like file splits.
"""

import bz2
import gzip
import hashlib
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import PurePosixPath
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.sources import files
from pricelever.workspace import materialize

CONTAINER_EXTENSION_PATTERN = r"\.(zip|xz|tgz|tar|tar\.gz|tar\.bz2)"
# Separates the container's path from the member's path within it.
MEMBER_SEPARATOR = "!/"
CHUNK_BYTES = 8 * 2**20

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "container": pa.string(),
        "file": pa.string(),
        "piece": pa.int64(),
        "content": pa.binary(),
        "sha256": pa.string(),
    }
)
_CHUNK_SCHEMA = (
    "container STRING, file STRING, piece BIGINT, content BINARY, sha256 STRING"
)
_EMPTY_DIGEST = hashlib.sha256().hexdigest()
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open, "xz": lzma.open}
# A zip member that is encrypted or uses an unsupported compression method raises `RuntimeError`. A dangling hard link
# raises `KeyError`.
_CORRUPTION_ERRORS = (
    EOFError,
    KeyError,
    RuntimeError,
    ValueError,
    gzip.BadGzipFile,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


def source_file_expr(file_expr: str) -> str:
    """Return a SQL expression for an extract's source file: its container if it has one, otherwise its own path."""
    container_expr = f"regexp_replace({file_expr}, r'(?s)({CONTAINER_EXTENSION_PATTERN}){MEMBER_SEPARATOR}.*', '$1')"
    return f"if(contains({file_expr}, '{MEMBER_SEPARATOR}'), {container_expr}, {file_expr})"


def _iter_zip_entries(stream: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    with zipfile.ZipFile(stream) as archive:
        for entry in archive.infolist():
            if not entry.is_dir():
                with archive.open(entry) as member:
                    yield entry.filename, member


def _iter_tar_entries(stream: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    with tarfile.open(fileobj=stream, mode="r:") as archive:
        yield from (
            (entry.name, archive.extractfile(entry))
            for entry in archive
            if entry.isfile() or entry.islnk()
        )
        stream.seek(archive.offset)
    # `tarfile` treats a corrupt or missing header as EOF, so check for the zero blocks that end a complete archive.
    has_end_marker = stream.read(tarfile.BLOCKSIZE) == bytes(tarfile.BLOCKSIZE)
    if not has_end_marker or any(
        block.strip(b"\0") for block in iter(partial(stream.read, CHUNK_BYTES), b"")
    ):
        raise tarfile.ReadError("The archive does not end after its last member.")


def _iter_members(
    path: str, name: str, stream: BinaryIO
) -> Iterator[tuple[str, BinaryIO]]:
    """Recursively yield the uncompressed files in `path`, unpacking one layer per extension of `name`."""
    stem, _, extension = name.rpartition(".")
    if stem and extension == "tgz":
        yield from _iter_members(path, f"{stem}.tar.gz", stream)
    elif stem and extension in _DECOMPRESSORS:
        with _DECOMPRESSORS[extension](stream) as decompressed:
            yield from _iter_members(path, stem, decompressed)
    elif stem and extension in ("zip", "tar"):
        for entry_name, member in (
            _iter_zip_entries if extension == "zip" else _iter_tar_entries
        )(stream):
            member_path = PurePosixPath(entry_name.lstrip("/"))
            # Skip hidden paths, as Spark does when listing a directory.
            if not any(
                part.startswith((".", "_")) and part != ".."
                for part in member_path.parts
            ):
                yield from _iter_members(
                    f"{path}{MEMBER_SEPARATOR}{member_path}", member_path.name, member
                )
    else:
        yield path, stream


def _split_into_chunks(
    member: BinaryIO, piece_bytes: int
) -> Iterator[tuple[bytes, str | None]]:
    """Yield a file's chunks without the line feeds between them. Only the last includes the file's SHA-256 digest."""
    digest, buffer = hashlib.sha256(), bytearray()
    for block in iter(partial(member.read, piece_bytes), b""):
        digest.update(block)
        complete_lines, newline, remainder = block.rpartition(b"\n")
        if newline and len(buffer) + len(block) > piece_bytes:
            yield bytes(buffer + complete_lines), None
            buffer = bytearray(remainder)
        else:
            buffer += block
    yield bytes(buffer), digest.hexdigest()


def _iter_container_chunks(
    container: str, stream: BinaryIO, piece_bytes: int
) -> Iterator[dict]:
    seen_paths = set()
    try:
        for path, member in _iter_members(container, container, stream):
            while path in seen_paths:
                path += "~"
            seen_paths.add(path)
            for index, (content, sha256) in enumerate(
                _split_into_chunks(member, piece_bytes)
            ):
                yield {
                    "container": container,
                    "file": path,
                    "piece": index,
                    "content": content,
                    "sha256": sha256,
                }
        if not seen_paths:
            yield {
                "container": container,
                "file": container,
                "piece": 0,
                "content": b"",
                "sha256": _EMPTY_DIGEST,
            }
    except (*_CORRUPTION_ERRORS, OSError) as error:
        # bzip2 has no dedicated exception. Any other `OSError` is a storage failure, so re-raise for a task retry.
        if (
            not isinstance(error, _CORRUPTION_ERRORS)
            and str(error) != "Invalid data stream"
        ):
            raise
        yield {"container": container, "content": b""}


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for container, stream in files.iter_file_streams(batches):
        for row in _iter_container_chunks(container, stream, piece_bytes):
            rows.append(row)
            if (
                batch_bytes := batch_bytes + len(container) + len(row["content"])
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_ARROW_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_ARROW_SCHEMA)


def unpack_containers(
    file_sources: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Unpack the containers in a DataFrame from `files.prepare_file_sources` into materialized chunks.

    Each row has the `container`, the member path (`file`), the zero-based chunk index (`piece`) and the `content`.
    A member's last chunk has the `sha256` of the whole uncompressed member. Members may be compressed files or nested
    containers. Hidden members and symbolic links are skipped, and duplicate names get a `~` suffix. A container with
    no members is treated as an empty file. One that cannot be fully unpacked produces a row with a null `file`, in
    addition to the chunks read before the failure.
    """
    chunks = file_sources.mapInArrow(
        partial(_unpack_batches, piece_bytes=piece_bytes), _CHUNK_SCHEMA
    )
    return materialize(chunks.hint("rebalance", "file", "piece"))
