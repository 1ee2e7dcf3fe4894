"""Compare job results with expected tables, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pricelever import statements

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 2e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot change which rows are paired."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return is_close or (math.isnan(left) and math.isnan(right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {list(set(actual_rows) ^ set(expected_rows))[:4]}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=True)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as {mismatches[:3]}"


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that a job's result matches the result of its reference SQL statement."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statements.load(statement_name))
        assert result_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "an empty result proves nothing"
    assert_same_rows(result_df, expected_rows)
