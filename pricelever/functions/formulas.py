"""Convert SQL expression strings to columns.

Arithmetic is written as SQL strings throughout the library. This stays close to mathematical notation, and a whole
expression is sent to the JVM in one call instead of several calls per operator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Return one aliased column per expression, for use in `select` or `agg`."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def add_derived_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Append derived columns. Each expression can reference the columns defined before it."""
    return df.select("*", *to_aliased_columns(**exprs))


def evaluate_once(expr: str) -> str:
    """Evaluate an expensive expression only once per row. A `select` can contain only one such column.

    Predicate pushdown through a projection duplicates the expressions that the filter references, but Spark
    cannot push a filter below the generator that produces the filtered column.
    """
    return f"explode(array({expr}))"
