"""Double machine learning (Chernozhukov et al., 2018) across all products.

Two nuisance models predict ln(price) and ln(demand) from seasonality, promotion and merchant. The elasticity
is the slope of the demand residuals on the price residuals. Cross-fitting predicts each fold with models
trained on the other folds, so overfitting cannot absorb the price variation that identifies the elasticity.

The models are hierarchical ridge regressions. A product's seasonality and promotion coefficients are shrunk
towards its family's, the family's towards the catalogue's, and each merchant has its own intercept.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.operators.causal import MIN_UNEXPLAINED_SHARE
from pricelever.operators.cleaning import with_log_columns
from pricelever.operators.context import CONTROLS, with_controls
from pricelever.operators.estimation import PRICE_VARIES, with_ols_fit
from pricelever.operators.regression import (
    pooled_sum_aggregates,
    coefficient_names,
    cross_product_name,
    prediction_expr,
    fit_ridge,
    cross_product_aggregates,
)
from pricelever.operators.skew import repartition_non_hot_keys, salted_join
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

TARGETS = ("log_price", "log_demand")
# Each prior has the weight of about one row, so it only matters where a product's own data is uninformative.
PENALTIES = dict(zip(CONTROLS, (0.1, 0.5, 0.5), strict=True))
PRODUCT_LEVEL_WEIGHT = 1.0

_VARIABLES = (*CONTROLS, *TARGETS)
_OFFER_FOLD_KEYS = ("product", "seller", "fold")


def _compute_training_sums(df: DataFrame, folds: int) -> DataFrame:
    """Compute out-of-fold counts, totals and cross-product sums per product, merchant and fold."""
    mean_aggs = {name: f"avg({name})" for name in _VARIABLES}
    fold_stats = df.groupBy(*_OFFER_FOLD_KEYS).agg(
        *to_aliased_columns(
            n="count(*)", **cross_product_aggregates(_VARIABLES), **mean_aggs
        )
    )
    replicated = fold_stats.withColumnRenamed("fold", "own_fold").selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) fold"
    )
    weighted = add_derived_columns(replicated, weight="if(fold = own_fold, 0, n)")
    offer_window = f"OVER (PARTITION BY {', '.join(_OFFER_FOLD_KEYS)})"
    deviation_exprs = {
        f"{name}_gap": f"{name} - try_divide(sum(weight * {name}) {offer_window}, sum(weight) {offer_window})"
        for name in mean_aggs
    }
    # Each pooled cross-product sum is the within-fold term plus the between-fold term.
    cross_product_aggs = {
        cross_product_name(
            a, b
        ): f"sum(if(weight > 0, {cross_product_name(a, b)} + weight * {a}_gap * {b}_gap, 0D))"
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    }
    total_aggs = {f"{name}_total": f"sum(weight * {name})" for name in mean_aggs}
    training_aggs = to_aliased_columns(
        n_held_out="sum(n - weight)",
        n_training="sum(weight)",
        **total_aggs,
        **cross_product_aggs,
    )
    return (
        add_derived_columns(weighted, **deviation_exprs)
        .groupBy(*_OFFER_FOLD_KEYS)
        .agg(*training_aggs)
    )


def _compute_product_sums(offer_sums: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate training means and within-merchant cross-product sums per product and fold, and add the family."""
    mean_aggs = to_aliased_columns(
        **{
            f"{name}_mean": f"try_divide(sum({name}_total), sum(n_training))"
            for name in _VARIABLES
        }
    )
    # Null family IDs hash to the same value, so products without a family are pooled together.
    return (
        offer_sums.groupBy("product", "fold")
        .agg(*mean_aggs, *to_aliased_columns(**pooled_sum_aggregates(_VARIABLES)))
        .join(catalog.select("product", "family_id"), "product", "left")
        .withColumn("family_id", xxhash64("family_id"))
    )


def _fit_product_models(product_sums: DataFrame) -> DataFrame:
    """Fit each product's `models`, one per fold, with control coefficients and an intercept for each target."""
    pooled_aggs = to_aliased_columns(**pooled_sum_aggregates(_VARIABLES))
    global_models = broadcast(
        fit_ridge(product_sums.groupBy("fold").agg(*pooled_aggs), TARGETS, PENALTIES)
    )
    family_sums = product_sums.groupBy("family_id", "fold").agg(
        *to_aliased_columns(n="count(*)"), *pooled_aggs
    )
    family_models = materialize(
        fit_ridge(family_sums.join(global_models, "fold"), TARGETS, PENALTIES)
    )
    with_priors = salted_join(
        product_sums, family_models, ["family_id", "fold"], "product"
    ).drop("n", "lane", "lanes")
    intercept_exprs = {
        f"{target}_usual": f"{target}_mean - {prediction_expr(target, CONTROLS, '{}_mean')}"
        for target in TARGETS
    }
    model_expr = f"struct(fold AS held_out, {', '.join([*coefficient_names(TARGETS, CONTROLS), *intercept_exprs])})"
    product_models = add_derived_columns(
        fit_ridge(with_priors, TARGETS, PENALTIES), **intercept_exprs
    )
    return product_models.groupBy("product").agg(
        *to_aliased_columns(models=f"sort_array(collect_list({model_expr}))")
    )


def _with_training_totals(df: DataFrame) -> DataFrame:
    """Add the out-of-fold row count and totals for each row's product and merchant."""
    base_window = "PARTITION BY product, seller ORDER BY fold"
    all_folds_window = (
        f"OVER ({base_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    current_fold_window = (
        f"OVER ({base_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    total_aggs = {
        "n_training": "count(*)",
        **{f"{name}_total": f"sum({name})" for name in _VARIABLES},
    }
    return add_derived_columns(
        df,
        **{
            name: f"{agg} {all_folds_window} - {agg} {current_fold_window}"
            for name, agg in total_aggs.items()
        },
    )


def _with_model(training_totals: DataFrame, models: DataFrame) -> DataFrame:
    """Add each target's intercept and coefficients to the training totals of each merchant and fold."""
    intercept_exprs = {}
    for target in TARGETS:
        residual_sum_expr = (
            f"{target}_total - {prediction_expr(target, CONTROLS, '{}_total')}"
        )
        prior_weight = double(PRODUCT_LEVEL_WEIGHT)
        intercept_exprs[f"{target}_level"] = (
            f"({residual_sum_expr} + {prior_weight} * {target}_usual) / (n_training + {prior_weight})"
        )
    with_fold_model = add_derived_columns(
        training_totals.join(models, "product"), model="models[fold]"
    ).select(*training_totals.columns, "model.*")
    return add_derived_columns(with_fold_model, **intercept_exprs)


def _cross_fit(df: DataFrame, catalog: DataFrame, folds: int) -> DataFrame:
    """Add out-of-fold intercepts and coefficients to each row.

    Most product-merchant pairs have so few rows that their sums are larger than the rows themselves. These sums are
    therefore computed within the product's partition. Only those of hot products are shuffled and materialized.
    """
    non_hot_rows, hot_rows = repartition_non_hot_keys(df, ["product"])
    non_hot_rows = with_log_columns(non_hot_rows)
    product_sums = _compute_product_sums(
        _compute_training_sums(non_hot_rows, folds), catalog
    )
    if hot_rows is not None:
        offer_sums = materialize(
            _compute_training_sums(with_log_columns(hot_rows), folds).withColumnRenamed(
                "n_held_out", "n"
            )
        )
        product_sums = product_sums.union(_compute_product_sums(offer_sums, catalog))
    models = _fit_product_models(materialize(product_sums))

    model_columns = [
        *coefficient_names(TARGETS, CONTROLS),
        *(f"{target}_level" for target in TARGETS),
    ]
    result = _with_model(_with_training_totals(non_hot_rows), models).select(
        *non_hot_rows.columns, *model_columns
    )
    if hot_rows is None:
        return result
    offer_models = _with_model(offer_sums.filter("n > 0"), models).select(
        *_OFFER_FOLD_KEYS, *model_columns
    )
    hot_result = salted_join(
        hot_rows,
        offer_models,
        _OFFER_FOLD_KEYS,
        salt="price, demand, spark_partition_id()",
        sizes=offer_sums,
    )
    return result.union(with_log_columns(hot_result).select(*result.columns))


def fit_debiased_slopes(
    df: DataFrame,
    promotions: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    folds: int = 5,
) -> DataFrame:
    """Estimate a debiased elasticity and heteroskedasticity-robust interval per product whose timestamped rows qualify.

    `price_variation_left` is the share of the variance in ln(price) that the models leave unexplained.
    The debiased elasticity is null when this is below `MIN_UNEXPLAINED_SHARE`.
    """
    # Hash `obs_id` so that duplicate rows share a fold, preventing leakage between folds.
    key_columns = to_aliased_columns(
        seller="xxhash64(merchant)", fold=f"int(pmod(xxhash64(obs_id), {folds}))"
    )
    projected = df.select("product", "observed_at", "price", "demand", *key_columns)
    features = materialize(
        with_controls(projected, promotions).drop("observed_at", "on_promo")
    )
    residuals = add_derived_columns(
        _cross_fit(features, catalog, folds),
        u=f"log_price - log_price_level - {prediction_expr('log_price', CONTROLS)}",
        v=f"log_demand - log_demand_level - {prediction_expr('log_demand', CONTROLS)}",
    )
    moment_aggs = {
        name: f"sum({' * '.join(name)})"
        for name in ("uu", "uv", "uuuu", "uuuv", "uuvv")
    }
    product_stats = compute_statistics(
        residuals, ["product"], settings, **moment_aggs
    ).filter(f"qualifies AND {PRICE_VARIES}")
    fits = add_derived_columns(
        with_ols_fit(product_stats),
        price_variation_left="try_divide(uu, sxx)",
        identified=f"price_variation_left >= {double(MIN_UNEXPLAINED_SHARE)}",
        effect="if(identified, if(flat_demand, 0D, uv / uu), NULL)",
        squared_scores="if(flat_demand, 0D, greatest(uuvv - 2 * effect * uuuv + effect * effect * uuuu, 0D))",
        error="if(identified, sqrt(squared_scores * n / (n - 1)) / uu, NULL)",
    )
    margin_of_error = f"{double(settings.critical_value)} * error"
    return fits.select(
        "product",
        "n",
        *to_aliased_columns(
            naive_elasticity=snap_to_zero("slope"),
            elasticity="effect",
            stderr="error",
            ci_low=f"effect - {margin_of_error}",
            ci_high=f"effect + {margin_of_error}",
        ),
        "price_variation_left",
    )
