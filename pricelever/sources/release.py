"""Releases: estimates, their summary and their model card, published atomically and read as a unit."""

import uuid
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators import cards
from pricelever.operators.cards import SCHEMA_VERSION, Provenance
from pricelever.operators.catalogue import (
    SUMMARY_FIELDS,
    rank_extreme_elasticities,
    summarize,
)
from pricelever.operators.estimation import ESTIMATE_FIELDS, PRICE_RANGE_FIELDS
from pricelever.settings import DEFAULTS, Settings
from pricelever.sources import files
from pricelever.workspace import new_work_folder

_TABLE_FIELDS = {
    "estimates": {"product": "STRING", **ESTIMATE_FIELDS, **PRICE_RANGE_FIELDS},
    "summary": {**SUMMARY_FIELDS, "ranked_products": "INT"},
    "inputs": {"file": "STRING", "sha256": "STRING", "status": "STRING"},
}


class UnusableReleaseError(ValueError):
    """Raised when a stored release fails validation and must not be used."""


class UnsupportedVersionError(UnusableReleaseError):
    """Raised when stored results have a schema version that this library cannot read."""


def read_card_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path`, pretty-printed or not, as `card_json`, with the file's path as `card_id`."""
    return spark.read.text(path, wholetext=True).select(
        *to_aliased_columns(card_id="_metadata.file_path", card_json="value")
    )


@dataclass(frozen=True)
class Release:
    """A directory with the Parquet tables `estimates` and `summary` and the JSON `model_card`, each written once.

    A release fitted from files may also list them in the `inputs` table.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def draft(cls, spark: SparkSession) -> Self:
        """Create a release in the work directory for results that are stored but not published."""
        return cls(spark, new_work_folder(spark, "draft"))

    @property
    def label(self) -> str:
        """The label the release was published with."""
        return self.folder.rpartition("/")[2].split(".", 2)[-1]

    def save(self, table: str, df: DataFrame) -> Self:
        """Write one of the release's tables, adding the schema version."""
        versioned_df = add_derived_columns(
            df.select(*_TABLE_FIELDS[table]), schema_version=f"'{SCHEMA_VERSION}'"
        )
        versioned_df.write.parquet(f"{self.folder}/{table}")
        return self

    def save_summary(self, estimates_df: DataFrame, settings: Settings) -> Self:
        """Write the summary of `estimates_df`, along with the configured size of the model card's rankings."""
        return self.save(
            "summary",
            add_derived_columns(
                summarize(estimates_df), ranked_products=str(settings.ranked_products)
            ),
        )

    def estimates(self, *extra_columns: str) -> DataFrame:
        """Read the stored estimates. `extra_columns` may include `min_price`, `max_price` and `schema_version`."""
        return self._scan("estimates").select(
            "product", *ESTIMATE_FIELDS, *extra_columns
        )

    def summary(self) -> DataFrame:
        """Read the stored summary."""
        return self._scan("summary").select(*SUMMARY_FIELDS)

    def inputs(self) -> DataFrame:
        """Read the digest and status of each of the fit's input files."""
        return self._scan("inputs").drop("schema_version")

    def card(self) -> DataFrame:
        """Read the stored model card as JSON text."""
        return read_card_files(self.spark, f"{self.folder}/model_card")

    def check_version(self) -> Self:
        """Validate the tables' schema version. Parquet column statistics answer this without reading rows."""
        estimates_df, summary_df = (
            self._scan(table).select("schema_version")
            for table in ("estimates", "summary")
        )
        unsupported_df = estimates_df.union(summary_df).filter(
            f"schema_version IS NULL OR schema_version != '{SCHEMA_VERSION}'"
        )
        if row := unsupported_df.first():
            raise UnsupportedVersionError(
                f"{self.folder} has schema version {row[0]}, not {SCHEMA_VERSION}."
            )
        return self

    def check_agreement(self) -> Self:
        """Validate that the summary and model card are consistent with the estimates."""

        def collect_sorted(df: DataFrame) -> list[str]:
            return sorted(repr(tuple(row)) for row in df.collect())

        expected_summary = collect_sorted(summarize(self.estimates()))
        if collect_sorted(self.summary()) != expected_summary:
            raise UnusableReleaseError(
                f"The summary in {self.folder} disagrees with its estimates."
            )
        card_rankings = collect_sorted(
            cards.extract_rankings(self.card()).drop("card_id")
        )
        ranking_size = (
            self._scan("summary").first().ranked_products or DEFAULTS.ranked_products
        )
        expected_rankings_df = rank_extreme_elasticities(
            self.estimates(), replace(DEFAULTS, ranked_products=ranking_size)
        )
        if collect_sorted(
            cards.summarize_cards(self.card()).select(*SUMMARY_FIELDS)
        ) != expected_summary or card_rankings != collect_sorted(expected_rankings_df):
            raise UnusableReleaseError(
                f"The model card in {self.folder} disagrees with its estimates."
            )
        return self

    def _scan(self, table: str) -> DataFrame:
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _TABLE_FIELDS[table].items()
        )
        return self.spark.read.schema(f"{columns_ddl}, schema_version STRING").parquet(
            f"{self.folder}/{table}"
        )


@dataclass(frozen=True)
class ReleaseStore:
    """A directory of numbered releases, of which the latest complete one is current.

    Each release is written to its own directory and becomes visible only once fully written. Nothing is overwritten,
    so an interrupted publish leaves the previous release current, and concurrent readers are unaffected.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str | None) -> Self:
        """Open the store in `directory`, or an empty store in a new work directory if none is given."""
        return cls(spark, directory or new_work_folder(spark, "releases"))

    def history(self) -> list[Release]:
        """List the complete releases, oldest first, without validating them."""
        names = files.list_complete_subfolders(self.spark, self.folder)
        return [
            Release(self.spark, f"{self.folder}/{name}")
            for name in names
            if name.partition(".")[0].isdigit()
        ]

    def newest(self) -> Release:
        """Return the current release for inspection, validating only its schema version."""
        if not (releases := self.history()):
            raise FileNotFoundError(
                f"The release in {self.folder} is missing or incomplete. Run a fit first."
            )
        return releases[-1].check_version()

    def current(self) -> Release:
        """Return the current release for pricing, after validating that its parts are consistent."""
        return self.newest().check_agreement()

    def publish(
        self,
        estimates_df: DataFrame,
        provenance: Provenance,
        settings: Settings = DEFAULTS,
        label: str = "fit",
        inputs: DataFrame | None = None,
    ) -> Release:
        """Publish estimates, which must include their price range, with a derived summary and model card."""
        release_numbers = [
            int(previous.folder.rpartition("/")[2].partition(".")[0])
            for previous in self.history()
        ]
        name = (
            f"{max(release_numbers, default=0) + 1:08d}.{uuid.uuid4().hex[:8]}.{label}"
        )
        release = Release(self.spark, f"{self.folder}/{name}").save(
            "estimates", estimates_df
        )
        release.save_summary(release.estimates(), settings)
        card_df = cards.assemble(
            release.estimates(), release.summary(), provenance, settings
        )
        card_df.write.json(f"{release.folder}/model_card", ignoreNullFields=False)
        if inputs is not None:
            release.save("inputs", inputs)
        files.mark_complete(self.spark, release.folder)
        return release
