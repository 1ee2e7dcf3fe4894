"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pricelever.functions.formulas import add_derived_columns
from pricelever.operators.ordering import first_per_key
from pricelever.sources import files

MAX_FOLDERS_READ = 16

MergeFunction = Callable[[DataFrame], DataFrame]


def latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key."""
    return lambda changes: first_per_key(changes, keys, [desc("version")])


def keep_all(changes: DataFrame) -> DataFrame:
    """Keep every row. This is the merge function for append-only tables."""
    return changes


def _versions_since_last_snapshot(names: list[str]) -> list[str]:
    return names[
        max(
            (index for index, name in enumerate(names) if name.endswith(".full")),
            default=0,
        ) :
    ]


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table that stores each batch's changes in a separate folder.

    `combine` merges the changes, tagged with their batch's `version`, into the current rows. Periodically a batch
    compacts the table into a full snapshot to keep reads fast; older folders then serve only as history.
    A folder becomes visible once it is fully written and is immutable from then on, so a job can fail at any
    point and safely retry the same batch.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: MergeFunction

    def _finished(self) -> dict[int, str]:
        """Map each committed version to its subfolder, oldest first."""
        return files.list_complete_attempts(self.spark, self.folder)

    def _scan(self, names: list[str]) -> DataFrame:
        paths = [
            f"{self.folder}/{name}" for name in _versions_since_last_snapshot(names)
        ]
        return self.spark.read.schema(f"{self.schema}, version BIGINT").parquet(*paths)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(self._finished())

    def changes(self) -> DataFrame:
        """Read the latest full snapshot, if any, and all later changes without merging them."""
        return self._scan(list(self._finished().values()))

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        names = _versions_since_last_snapshot(list(self._finished().values()))
        stored_df = self._scan(names)
        return (self.combine(stored_df) if len(names) > 1 else stored_df).drop(
            "version"
        )

    def upsert(self, version: int, changes: DataFrame) -> None:
        """Upsert a batch with one row per key, skipping it if already committed. New versions must be increasing."""
        committed = self._finished()
        if version in committed:
            return
        if version < max(committed, default=version):
            raise ValueError(
                f"Batch {version} is older than the last one applied to {self.folder}."
            )
        names = list(committed.values())
        suffix = "changes"
        if len(_versions_since_last_snapshot(names)) >= MAX_FOLDERS_READ:
            all_changes_df = self._scan(names).unionByName(
                add_derived_columns(changes, version=f"{version}L")
            )
            changes = self.combine(all_changes_df).drop("version")
            suffix = "full"
        add_derived_columns(changes, version=f"{version}L").write.parquet(
            f"{self.folder}/{files.new_attempt_name(version)}.{suffix}"
        )
