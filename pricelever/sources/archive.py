"""Restore delivered extracts from the archive table, which stores one CSV file per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.sources import files

# SQL expression that parses a restored extract's `file_id` from the `file` column of its records.
RESTORED_FILE_ID = (
    "try_cast(substring_index(substring_index(file, '/', -1), '.', 1) AS BIGINT)"
)


def restore_extracts(
    archive: DataFrame, output_dir: str, name_expr: str = "concat(file_id, '.csv')"
) -> str:
    """Write each extract with non-null `csv_text` to `output_dir`, byte for byte, for replay.

    `name_expr` is a SQL expression for the relative file path. The path may include subdirectories, and an extension
    such as `.gz` enables compression. Each task writes the files for its own partition, and retries are idempotent.
    """
    target = files.qualify_path(archive.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_arrow_path(target)
        for batch in batches:
            paths = [f"{root}/{relative_path}" for relative_path in batch["name"]]
            for parent in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(parent)
            for path, text in zip(paths, batch["csv_text"], strict=True):
                with filesystem.open_output_stream(path) as stream:
                    stream.write(text.as_buffer())
            yield batch.select(["name"])

    restorable_extracts = archive.filter("csv_text IS NOT NULL").selectExpr(
        f"{name_expr} AS name", "csv_text"
    )
    restorable_extracts.mapInArrow(write_files, "name STRING").write.format(
        "noop"
    ).mode("append").save()
    files.mark_complete(archive.sparkSession, target)
    return target
