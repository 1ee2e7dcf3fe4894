"""A table of daily snapshots, where each date can be overwritten independently."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from pricelever.operators.ordering import first_per_key
from pricelever.sources import files

_SNAPSHOT_VERSION_SCHEMA = "snapshot_date DATE, edition STRING"
_COMMIT_SCHEMA = f"{_SNAPSHOT_VERSION_SCHEMA}, number BIGINT, is_final BOOLEAN"
_SNAPSHOT_VERSION_KEYS = ["snapshot_date", "edition"]


@dataclass(frozen=True)
class SnapshotStore:
    """A snapshot store backed by two append-only Parquet tables: `rows` (data) and `commits` (commit log).

    The data follows `schema` and is partitioned by date and version ID (`edition`). The latest commit for a date
    identifies its current version. Commits are written after the data, so an interrupted overwrite leaves the previous
    snapshot readable.
    """

    spark: SparkSession
    folder: str
    schema: str

    def _scan(self, table: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        path = f"{self.folder}/{table}"
        return (
            reader.parquet(files.literal(path))
            if files.exists(self.spark, path)
            else reader.parquet()
        )

    def commits(self) -> DataFrame:
        """Return the latest commit for each date."""
        return first_per_key(
            self._scan("commits", _COMMIT_SCHEMA),
            ["snapshot_date"],
            [desc("number"), "edition"],
        )

    def final_dates(self) -> set[date]:
        """Return the dates whose snapshot is final: committed on or after that date, so no more rows can arrive."""
        return {
            row.snapshot_date for row in self.commits().filter("is_final").collect()
        }

    def commit(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Commit `df` as the snapshots for `dates`. A date with no rows gets an empty snapshot."""
        version_id = uuid.uuid4().hex
        commit_number = (self.commits().agg(F.max("number")).first()[0] or 0) + 1
        df.withColumn("edition", lit(version_id)).write.parquet(
            f"{self.folder}/rows", "append", _SNAPSHOT_VERSION_KEYS
        )
        commit_rows = [
            (day, version_id, commit_number, day <= datetime.now(UTC).date())
            for day in dates
        ]
        commits_df = self.spark.createDataFrame(
            commit_rows, _COMMIT_SCHEMA
        ).repartition(1)
        commits_df.write.parquet(f"{self.folder}/commits", "append")

    def read(self) -> DataFrame:
        """Read the current snapshot for each date, including `snapshot_date`. Unreferenced versions are not scanned."""
        # One commit per date, so this is small enough to collect and broadcast.
        current_versions_df = self.commits().select(*_SNAPSHOT_VERSION_KEYS)
        is_current_version = col("edition").isin(
            {row.edition for row in current_versions_df.collect()}
        )
        snapshots_df = self._scan(
            "rows", f"{self.schema}, {_SNAPSHOT_VERSION_SCHEMA}"
        ).filter(is_current_version)
        return snapshots_df.join(
            broadcast(current_versions_df), _SNAPSHOT_VERSION_KEYS
        ).drop("edition")
