"""Read and write tables. Each input is a Parquet file or folder named `<name>.parquet` in the data folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelever.sources import files
from pricelever.workspace import new_work_folder

log = logging.getLogger(__name__)

SCHEMAS = {
    "price_observations": """obs_id BIGINT, product STRING, category STRING, price STRING, demand STRING,
        merchant STRING, observed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    "observation_files": "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, csv_text STRING",
    "observation_fixes": """fix_id BIGINT, obs_id BIGINT, fix_kind STRING, product STRING, category STRING,
        price STRING, demand STRING, issued_at TIMESTAMP_NTZ""",
    "price_plans": """line_id BIGINT, plan_id BIGINT, product STRING, price_change_pct DOUBLE,
        submitted_at TIMESTAMP_NTZ""",
    "whatif_requests": "request_id BIGINT, product STRING, price_change_pct DOUBLE, requested_at TIMESTAMP_NTZ",
    "model_cards": "card_id BIGINT, card_json STRING",
    "impressions": "impression_id BIGINT, product STRING, price DOUBLE, seen_at TIMESTAMP_NTZ",
    "product_catalog": "product STRING, brand STRING, family_id BIGINT, list_price DOUBLE",
    "unit_costs": "cost_id BIGINT, product STRING, valid_from TIMESTAMP_NTZ, unit_cost DOUBLE",
    "promotions": "promo_id BIGINT, product STRING, starts_at TIMESTAMP_NTZ, ends_at TIMESTAMP_NTZ",
    "price_tests": "reading_id BIGINT, test_id BIGINT, product STRING, arm STRING, price DOUBLE, demand BIGINT",
    "lineitem": "l_partkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE",
    "part": "p_partkey BIGINT, p_type STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first, in micro-batches of about `batch_bytes`, or in one batch if unset."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def write_table(
    df: DataFrame, folder: str | None, name: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of the Parquet table `name` to `folder`, or to a new work folder, and read it back.

    Each version is a numbered subfolder. Older versions are retained to protect against failed writes and to keep
    concurrent reads valid. Rows are first rebalanced by the `partitions` columns; otherwise every task would write a
    file to every partition.
    """
    spark = df.sparkSession
    table_dir = f"{folder or new_work_folder(spark, 'output')}/{name}"
    path = f"{table_dir}/{files.new_attempt_name(max(files.list_complete_attempts(spark, table_dir), default=0) + 1)}"
    output_df = df.hint("rebalance", *partitions) if partitions else df
    output_df.write.parquet(path, partitionBy=list(partitions) or None)
    log.info("Wrote %s", path)
    return spark.read.schema(df.schema).parquet(files.literal(path))


def read_output(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the latest complete version of a table written by `write_table`.

    If none exists, return an empty DataFrame when `schema` is given and raise `FileNotFoundError` otherwise.
    """
    latest = list(files.list_complete_attempts(spark, f"{folder}/{name}").values())[-1:]
    if not (latest or schema):
        raise FileNotFoundError(f"{folder} holds no complete table {name}.")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        *[files.literal(f"{folder}/{name}/{version_dir}") for version_dir in latest]
    )
