"""Determine which products have enough data to fit and diagnose why the others are excluded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import double
from pricelever.operators import cleaning
from pricelever.operators.cleaning import IS_CLEAN, IS_COMPLETE
from pricelever.operators.estimation import (
    PRICE_VARIES,
    with_quality_flags,
    with_ols_fit,
)
from pricelever.operators.ordering import top_n_per_key
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import (
    merge_partial_stats,
    compute_statistics,
    compute_partial_stats,
    with_exact_price_count,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# Outlier thresholds, as multiples of the product's typical price or demand. Values beyond them are likely errors.
SUSPECT_PRICE_FACTOR = 5
SUSPECT_DEMAND_FACTOR = 15


@dataclass(frozen=True)
class PreparedPanel:
    """All clean rows, each flagged with whether its product `qualifies`."""

    clean: DataFrame
    qualifying_products: int
    qualifying_rows: int

    @property
    def qualifying(self) -> DataFrame:
        """The rows of products with enough data and price variation."""
        return self.clean.filter("qualifies").drop("qualifies")


def prepare_panel(raw_df: DataFrame, settings: Settings = DEFAULTS) -> PreparedPanel:
    """Clean the observations and flag qualifying products. This join is not required for fitting."""
    clean_df = cleaning.clean(raw_df)
    product_stats = materialize(
        compute_statistics(clean_df, ["product"], settings).select(
            "product", "n", "qualifies"
        )
    )
    num_products, num_rows = (
        product_stats.filter("qualifies")
        .selectExpr("count(*)", "coalesce(sum(n), 0)")
        .first()
    )
    flagged = salted_join(
        clean_df,
        product_stats.drop("n"),
        ["product"],
        "price, demand, spark_partition_id()",
        sizes=product_stats,
    )
    return PreparedPanel(
        flagged.select(*(f"`{name}`" for name in clean_df.columns), "qualifies"),
        num_products,
        num_rows,
    )


def find_outliers(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find clean rows that look like data entry errors or demand spikes, among products with enough rows.

    `price_ratio` and `demand_ratio` compare a row with its product's leave-one-out geometric mean.
    """
    product_stats = compute_statistics(df, ["product"], settings).filter(
        f"n >= {max(settings.min_rows, 2)}"
    )
    log_sums = materialize(product_stats.select("product", "n", "sum_x", "sum_y"))
    flagged = add_derived_columns(
        salted_join(df, log_sums, ["product"], "obs_id, spark_partition_id()"),
        price_ratio="price / exp((sum_x - ln(price)) / (n - 1))",
        demand_ratio="demand / exp((sum_y - ln(demand)) / (n - 1))",
        reason=f"""CASE
            WHEN abs(ln(price_ratio)) > ln({SUSPECT_PRICE_FACTOR}) THEN 'price_off_scale'
            WHEN demand_ratio > {SUSPECT_DEMAND_FACTOR} THEN 'demand_burst'
        END""",
    )
    columns = [
        "obs_id",
        "product",
        "merchant",
        "price",
        "demand",
        "price_ratio",
        "demand_ratio",
        "reason",
    ]
    return flagged.filter("reason IS NOT NULL").select(*columns)


def compute_product_support(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each product's clean row and price counts, price range, unrounded means and most common category."""
    product_stats = merge_partial_stats(
        compute_partial_stats(df, ["product", "category"], settings),
        ["product"],
        settings,
    )
    return with_exact_price_count(product_stats, df, ["product"]).select(
        "product",
        "n",
        "n_prices",
        "min_price",
        "max_price",
        *to_aliased_columns(
            avg_price="mean_price",
            avg_demand="mean_demand",
            category="coalesce(category, '')",
        ),
        "qualifies",
    )


def _compute_retention_stats(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each product's clean-row statistics and its raw and complete row counts in a single scan."""
    masked = cleaning.coerce_numeric(raw_df).select(
        "product",
        *to_aliased_columns(
            complete=IS_COMPLETE,
            price=f"if({IS_CLEAN}, price, NULL)",
            demand=f"if({IS_CLEAN}, demand, NULL)",
        ),
    )
    return compute_statistics(
        masked, ["product"], settings, n_raw="count(*)", n_complete="count_if(complete)"
    )


def profile_stages(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the rows and products remaining after each preparation stage."""
    count_exprs = {
        "raw": "n_raw",
        "complete": "n_complete",
        "clean": "n",
        "qualifying": "if(qualifies, n, 0)",
    }
    stages = [
        f"""struct('{stage}' AS stage, coalesce(sum({count_expr}), 0) AS n_rows, {len(raw_df.columns)} AS n_columns,
                   count_if(product IS NOT NULL AND {count_expr} > 0) AS n_products)"""
        for stage, count_expr in count_exprs.items()
    ]
    totals = _compute_retention_stats(raw_df, settings).agg(
        *to_aliased_columns(stages=f"array({', '.join(stages)})")
    )
    return totals.selectExpr("inline(stages)")


def diagnose_products(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the first failed elasticity reliability check for each observed product, or 'reliable' if all pass."""
    fits = with_quality_flags(
        with_ols_fit(
            _compute_retention_stats(raw_df.filter("product IS NOT NULL"), settings)
        ),
        settings,
    )
    verdict = f"""CASE
        WHEN n = 0 THEN 'no_clean_rows'
        WHEN n < {settings.min_rows} THEN 'too_few_rows'
        WHEN NOT (qualifies AND {PRICE_VARIES}) THEN 'too_few_prices'
        WHEN reliable THEN 'reliable'
        WHEN NOT well_fit THEN 'poor_fit'
        WHEN slope > 0 THEN 'positive'
        WHEN slope > {double(settings.max_slope)} THEN 'too_flat'
        ELSE 'too_steep'
    END"""
    return fits.select(
        "product", "n_raw", *to_aliased_columns(n_clean="n", verdict=verdict)
    )


def find_unknown_products(
    requests: DataFrame, plan_lines: DataFrame, product_verdicts: DataFrame
) -> DataFrame:
    """Find products referenced by requests or plan lines that have no estimate, with the reason."""
    request_refs = requests.select(
        "product", *to_aliased_columns(id="request_id", planned="false")
    )
    plan_refs = plan_lines.select(
        "product", *to_aliased_columns(id="line_id", planned="true")
    )
    reference_counts = (
        request_refs.union(plan_refs)
        .filter("product IS NOT NULL")
        .distinct()
        .groupBy("product")
        .agg(
            *to_aliased_columns(
                n_requests="count_if(NOT planned)", n_plan_lines="count_if(planned)"
            )
        )
    )
    return (
        reference_counts.join(product_verdicts, "product", "left")
        .select(
            *reference_counts.columns,
            *to_aliased_columns(reason="coalesce(verdict, 'never_observed')"),
        )
        .filter(
            "reason IN ('never_observed', 'no_clean_rows', 'too_few_rows', 'too_few_prices')"
        )
    )


def preview(raw_df: DataFrame, settings: Settings = DEFAULTS, n: int = 5) -> DataFrame:
    """Return the first `n` rows by `obs_id` from the full panel and its qualifying subset, with their raw values."""
    clean_df = cleaning.clean(cleaning.with_raw_texts(raw_df))
    # The first `n` qualifying rows can only belong to the `n` qualifying products that appear first.
    products = compute_statistics(
        clean_df, ["product"], settings, first_id="min(obs_id)"
    ).filter("qualifies")
    earliest_products = broadcast(
        products.orderBy("first_id").limit(n).select("product")
    )
    stages = {
        "raw": cleaning.with_raw_texts(raw_df),
        "qualifying": clean_df.join(earliest_products, "product", "left_semi"),
    }
    raw_preview, qualifying_preview = (
        stage_df.select(
            "obs_id",
            "product",
            "category",
            *to_aliased_columns(
                price="price_text", demand="demand_text", stage=f"'{stage}'"
            ),
        )
        .orderBy("obs_id")
        .limit(n)
        for stage, stage_df in stages.items()
    )
    ranked = top_n_per_key(
        raw_preview.union(qualifying_preview), ["stage"], ["obs_id"], n
    )
    return ranked.select(
        "stage", "rank", "obs_id", "product", "category", "price", "demand"
    )
