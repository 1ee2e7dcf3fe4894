"""Evaluate elasticity estimation methods against randomised price tests."""

from functools import reduce

from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
)
from pricelever.workspace import materialize

SCORECARD_SCHEMA = """method STRING, n_products BIGINT, median_error DOUBLE, plain_median_error DOUBLE,
    pct_same_decision DOUBLE"""


def compare_methods(
    estimates_by_method: dict[str, DataFrame], test_results: DataFrame
) -> DataFrame:
    """Return one row per method, comparing `elasticity` with `tested_elasticity` for products that have both.

    Only products covered by the 'plain' baseline are included, and each method is compared with the baseline on the
    products they share. Exact medians are computed from ranks, so no single task holds all errors.
    """
    method_dfs = [
        df.select("product", *to_aliased_columns(method=f"'{name}'"), "elasticity")
        for name, df in estimates_by_method.items()
    ]
    matched = materialize(
        reduce(DataFrame.union, method_dfs)
        .filter("elasticity IS NOT NULL")
        .join(test_results, "product")
    )
    baseline = matched.filter("method = 'plain'").select(
        "product", *to_aliased_columns(plain="elasticity")
    )
    with_baseline = materialize(matched.join(baseline, "product"))
    agreement_aggs = to_aliased_columns(
        n="count(*)",
        share="100 * avg(int((elasticity < -1) = (tested_elasticity < -1)))",
    )
    method_stats = {
        name: (n, agreement_pct)
        for name, n, agreement_pct in with_baseline.groupBy("method")
        .agg(*agreement_aggs)
        .collect()
    }
    method_stats = dict.fromkeys(estimates_by_method, (0, None)) | method_stats

    unpivoted = with_baseline.selectExpr(
        "method",
        "tested_elasticity",
        "posexplode(array(elasticity, plain)) AS (side, value)",
    )
    errors = add_derived_columns(unpivoted, error="abs(value - tested_elasticity)")
    count_entries = ", ".join(
        f"'{name}', {n}L" for name, (n, _) in method_stats.items()
    )
    ranked = with_running_aggregates_by_key(
        errors, ["method", "side"], ["error"], rank=RunningAggregate("sum", "1")
    )
    medians_df = (
        ranked.filter(f"abs(2 * rank - 1 - map({count_entries})[method]) <= 1")
        .groupBy("method", "side")
        .avg("error")
    )
    medians = {(name, side): error for name, side, error in medians_df.collect()}
    rows = [
        (name, n, medians.get((name, 0)), medians.get((name, 1)), agreement_pct)
        for name, (n, agreement_pct) in method_stats.items()
    ]
    return test_results.sparkSession.createDataFrame(rows, SCORECARD_SCHEMA)
