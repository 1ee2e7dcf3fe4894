"""Single-pass, in-memory decompression of small gzip and bzip2 files.

Reading a compressed file line by line takes at least two scans, each of which sets up a decompressor and a line
reader. For a file of a few kilobytes, that overhead far exceeds the cost of parsing its records.
"""

import bz2
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.workspace import materialize

COMPRESSED_EXTENSION_PATTERN = r"\.(gz|bz2)"
MAX_COMPRESSED_BYTES = 128 * 2**10

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FILE_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "content": pa.binary(),
    }
)
_FILE_SCHEMA = "path STRING, length BIGINT, sha256 STRING, content BINARY"


def _decompress_bytes(path: str, compressed: bytes, limit: int) -> bytes | None:
    content = bytearray()
    # A file may contain multiple concatenated streams.
    while compressed:
        decompressor = (
            bz2.BZ2Decompressor()
            if path.endswith(".bz2")
            else zlib.decompressobj(_GZIP_WBITS)
        )
        try:
            content += decompressor.decompress(compressed, limit + 1 - len(content))
        except (OSError, zlib.error):
            return None
        if not decompressor.eof or len(content) > limit:
            return None
        compressed = decompressor.unused_data
    return bytes(content)


def _decompress_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            compressed = content.as_py()
            row = (
                path,
                len(compressed),
                hashlib.sha256(compressed).hexdigest(),
                _decompress_bytes(path, compressed, limit),
            )
            yield pa.record_batch([[value] for value in row], schema=_FILE_ARROW_SCHEMA)


def decompress_files(listing_df: DataFrame, limit: int) -> DataFrame:
    """Decompress each file in a binary scan and materialize its `path`, `length`, `sha256` and `content`.

    `length` and `sha256` describe the compressed bytes. `content` is null if it would exceed `limit` bytes, or if the
    file contains anything other than complete, valid streams.
    """
    return materialize(
        listing_df.select("path", "content").mapInArrow(
            partial(_decompress_batches, limit=limit), _FILE_SCHEMA
        )
    )
