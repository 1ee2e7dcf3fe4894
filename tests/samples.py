"""Small test datasets and helpers. All products, merchants and figures are synthetic."""

import itertools
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricelever.operators.cards import Provenance
from pricelever.operators.estimation import ESTIMATE_SCHEMA
from pricelever.sources.release import Release, ReleaseStore
from pricelever.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Non-nullable columns by table. For tables in `UNIQUE_KEY_TABLES`, the first column is also a unique key.
NON_NULL_COLUMNS = {
    "price_observations": ("obs_id", "received_at"),
    "observation_files": ("file_id", "file_name", "delivered_at"),
    "observation_fixes": ("fix_id", "issued_at"),
    "price_plans": ("line_id", "plan_id", "submitted_at"),
    "whatif_requests": ("request_id", "requested_at"),
    "model_cards": ("card_id",),
    "impressions": ("impression_id",),
    "product_catalog": ("product",),
    "unit_costs": ("cost_id", "product", "valid_from"),
    "promotions": ("promo_id", "product", "starts_at"),
    "price_tests": ("reading_id", "test_id", "product"),
    "lineitem": (),
    "part": ("p_partkey",),
}
UNIQUE_KEY_TABLES = (
    "observation_files",
    "model_cards",
    "product_catalog",
    "unit_costs",
    "promotions",
    "part",
)

# Observed demand at each price, for products whose regression lines can be computed by hand.
CURVES = {
    "elastic": {1: [64] * 4, 2: [16] * 4, 4: [4] * 4},
    "inelastic": {1: [8] * 4, 4: [4] * 4, 16: [2] * 4},
    "scattered": {1: [40, 50, 60, 70], 2: [15, 20, 25, 30], 4: [5, 7, 9, 11]},
    "positive": {1: [1] * 4, 2: [4] * 4, 4: [16] * 4},
    "extreme": {1: [16777216] * 4, 2: [4096] * 4, 4: [1] * 4},
    "shallow": {1: [100] * 4, 2: [99] * 4, 4: [98] * 4},
    "noisy": {1: [10, 20, 40, 80], 2: [9, 18, 36, 72], 4: [8, 16, 32, 64]},
    "flat": {1: [7] * 4, 2: [7] * 4, 4: [7] * 4},
    "short": {1: [64] * 4, 2: [16] * 4, 4: [4] * 3},
    "two_prices": {1: [64] * 6, 2: [16] * 6},
}
KNOWN_ESTIMATES = [
    ("elastic", -2.0, -2.0, -2.0, 1.0, 12, 2.33, 28.0, "", True, True, True),
    ("inelastic", -0.5, -0.5, -0.5, 1.0, 12, 7.0, 4.67, "", True, False, True),
    (
        "scattered",
        -1.4054,
        -1.6886,
        -1.1222,
        0.9044,
        12,
        2.33,
        28.5,
        "",
        True,
        True,
        True,
    ),
    ("positive", 2.0, 2.0, 2.0, 1.0, 12, 2.33, 7.0, "", True, True, False),
    ("extreme", -12.0, -12.0, -12.0, 1.0, 12, 2.33, 5593771.0, "", True, True, False),
    ("shallow", -0.0146, -0.0146, -0.0145, 1.0, 12, 2.33, 99.0, "", True, False, False),
    (
        "noisy",
        -0.161,
        -1.0098,
        0.6878,
        0.0136,
        12,
        2.33,
        33.75,
        "",
        False,
        False,
        False,
    ),
    ("flat", 0.0, 0.0, 0.0, 0.0, 12, 2.33, 7.0, "", False, False, False),
]
POINT_SCHEMA = "product STRING, price DOUBLE, demand DOUBLE"


def day_timestamp(days: float) -> datetime:
    """Return the timestamp `days` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=days)


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in re.findall(r"(\w+) (\w+)", schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing keys become null). `schema` is DDL or an input table name."""
    return spark.createDataFrame(
        _to_arrow_table(rows, SCHEMAS.get(schema, schema)), SCHEMAS.get(schema, schema)
    )


def curve_points(curves: dict[str, dict[float, list[float]]]) -> list[tuple]:
    """Flatten `curves` into (product, price, demand) rows."""
    return [
        (product, float(price), float(demand))
        for product, curve in curves.items()
        for price, demands in curve.items()
        for demand in demands
    ]


def make_observations(rows: Iterable[tuple]) -> list[dict]:
    """Convert (product, price, demand) rows to raw observations, one per day."""
    return [
        {
            "obs_id": index,
            "product": product,
            "price": str(price),
            "demand": str(demand),
            "merchant": "shop",
            "observed_at": day_timestamp(index % 700),
            "received_at": day_timestamp(index % 700),
        }
        for index, (product, price, demand) in enumerate(rows)
    ]


def estimates(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create an estimates DataFrame, defaulting omitted fields to those of a typical reliable estimate."""
    defaults = {
        "r2": 0.5,
        "n": 12,
        "avg_price": 100.0,
        "avg_demand": 10.0,
        "category": "",
        "well_fit": True,
    }
    records = [
        {**defaults, "reliable": True, "elastic": abs(row["elasticity"]) > 1, **row}
        for row in rows
    ]
    return make_df(spark, records, ESTIMATE_SCHEMA)


def publish(spark: SparkSession, output_dir: Path, rows: Iterable[dict]) -> Release:
    """Publish a release built with `estimates`, giving every row a fitted price range of 80 to 110."""
    estimates_df = estimates(spark, rows).selectExpr(
        "*", "80D AS min_price", "110D AS max_price"
    )
    return ReleaseStore(spark, str(output_dir)).publish(
        estimates_df, Provenance("sample")
    )


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | dict]
) -> str:
    """Append one Parquet file to a table under `data_dir` and return `data_dir`."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(
        table_path(data_dir, table_name),
        columns=_to_arrow_table([], SCHEMAS[table_name]).column_names,
    ).to_pylist()


def _edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows, keyed by table, for products with valid but unusual titles, prices, timestamps or IDs."""
    rng = random.Random(0)
    ids = itertools.chain([-(2**63), 2**63 - 1], itertools.count(10**12))
    prices = dict.fromkeys(
        ["", "   ", "a\0b", "\uffff", "😀", "undated", "old"], (5.0, 6.0, 7.0)
    )
    prices |= {
        "under a cent": (0.001, 0.002, 0.004),
        "half cents": (1.005, 2.675, 3.125),
        "dear": (1e9, 2e9, 3.5e9),
    }
    rows_by_table = defaultdict(list)

    def add_row(table_name: str, *values: object) -> None:
        rows_by_table[table_name] += _to_arrow_table(
            [(next(ids), *values)], SCHEMAS[table_name]
        ).to_pylist()

    for product, price_levels in prices.items():
        for index in range(48):
            price = rng.choice(price_levels)
            timestamp = day_timestamp(15 * index)
            demand = 100 * (price / price_levels[0]) ** -2 * rng.uniform(0.8, 1.2)
            category, merchant = rng.choices(["", None, "z"], k=2)
            observed_at = {
                "undated": None,
                "old": day_timestamp(15 * index - 30_000),
            }.get(product, timestamp)
            add_row(
                "price_observations",
                product,
                category,
                str(price),
                str(demand),
                merchant,
                observed_at,
                timestamp,
            )
        for cost in (
            price_levels[0] / 2,
            price_levels[0] / 3,
            math.nan,
            -math.inf,
            0.0,
        ):
            add_row("unit_costs", product, day_timestamp(rng.randrange(400)), cost)
        for change in (-1.0, -0.9999999999, 1e308, -0.0, 0.2, -0.5):
            add_row(
                "price_plans", rng.randrange(-5, 0), product, change, day_timestamp(1)
            )
            add_row(
                "whatif_requests",
                product,
                change,
                day_timestamp(rng.choice([-20_000, 400, 20_000])),
            )
        rows_by_table["product_catalog"].append(
            {"product": product, "brand": "", "family_id": -1, "list_price": math.nan}
        )
    return rows_by_table


def make_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy each table with added edge-case rows, nulls and duplicates, in random order across three files."""
    edge_cases = _edge_case_rows()
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = []
        for row in read_rows(source_dir, table_name) + edge_cases[table_name]:
            # Seed from the row contents so that duplicate rows stay identical.
            rng = random.Random(repr(row))
            dirty_row = {
                key: value
                for key, value in row.items()
                if key in non_null_columns or rng.random() > 0.03
            }
            rows += [dirty_row] * (
                3 if table_name not in UNIQUE_KEY_TABLES and rng.random() < 0.03 else 1
            )
        random.Random(table_name).shuffle(rows)
        for part in range(3):
            add_parquet_file(output_dir, table_name, rows[part::3])
    return str(output_dir)
