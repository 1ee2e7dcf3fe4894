"""Clean raw observations into rows with a product, a positive price and a positive demand."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from pricelever.functions.formulas import add_derived_columns, evaluate_once
from pricelever.functions.numbers import is_finite, parse_number
from pricelever.settings import STANDARD_COLUMNS, Columns

MEASURES = ("price", "demand")
REQUIRED_COLUMNS = ("product", *MEASURES)

# Both predicates expect the output of `coerce_numeric` and never evaluate to null.
IS_COMPLETE = "(product IS NOT NULL AND price IS NOT NULL AND demand IS NOT NULL)"
IS_CLEAN = f"({IS_COMPLETE} AND price > 0 AND demand > 0)"


def standardize_columns(
    raw: DataFrame, columns: Columns = STANDARD_COLUMNS
) -> DataFrame:
    """Rename source columns to the standard names and cast product and category to strings."""
    source_columns = asdict(columns)
    missing = [
        source_columns[name]
        for name in REQUIRED_COLUMNS
        if source_columns[name] not in raw.columns
    ]
    if missing:
        raise ValueError(
            f"The observations lack the columns {missing}; they have {raw.columns}."
        )
    without_conflicts = raw.drop(
        *(name for name in source_columns if name not in source_columns.values())
    )
    rename_map = {source: name for name, source in source_columns.items()}
    renamed = without_conflicts.toDF(
        *(rename_map.get(column, column) for column in without_conflicts.columns)
    )
    string_columns = [
        name for name in ("product", "category") if name in renamed.columns
    ]
    return renamed.withColumns(
        {name: expr(f"string({name})") for name in string_columns}
    )


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Convert string or numeric price and demand to doubles. Unparseable and non-finite values become null."""

    def to_double_expr(name: str) -> str:
        is_numeric = isinstance(raw.schema[name].dataType, NumericType)
        return f"double({name})" if is_numeric else parse_number(f"string({name})")

    parsed = add_derived_columns(
        raw,
        parsed_measures=evaluate_once(
            f"struct({to_double_expr('price')} AS price, {to_double_expr('demand')} AS demand)"
        ),
    )
    field_paths = {name: f"parsed_measures.{name}" for name in MEASURES}
    finite_columns = {
        name: expr(f"if({is_finite(path)}, {path}, NULL)")
        for name, path in field_paths.items()
    }
    return parsed.withColumns(finite_columns).drop("parsed_measures")


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null product, price or demand. Category is optional."""
    return df.filter(IS_COMPLETE)


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep rows with positive price and demand, as the log transform requires. Zero demand is dropped, not offset."""
    return df.filter("price > 0 AND demand > 0")


def clean(raw: DataFrame) -> DataFrame:
    """Return valid rows with numeric price and demand, preserving duplicates and all other columns."""
    return filter_positive(drop_missing(coerce_numeric(raw)))


def with_log_columns(df: DataFrame) -> DataFrame:
    """Add the natural logarithms `log_price` and `log_demand`."""
    return add_derived_columns(df, log_price="ln(price)", log_demand="ln(demand)")


def with_raw_texts(raw: DataFrame) -> DataFrame:
    """Preserve the raw price and demand as strings in `price_text` and `demand_text`."""
    return add_derived_columns(
        raw, price_text="string(price)", demand_text="string(demand)"
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean` drops, with their raw values and the first matching `reason`."""
    return add_derived_columns(
        coerce_numeric(with_raw_texts(raw)).filter(f"NOT {IS_CLEAN}"),
        reason="""CASE
            WHEN product IS NULL THEN 'missing_product'
            WHEN price IS NULL THEN 'missing_price'
            WHEN demand IS NULL THEN 'missing_demand'
            WHEN price <= 0 THEN 'nonpositive_price'
            ELSE 'nonpositive_demand'
        END""",
    )
