"""Elasticity estimates pooled across the products in a category."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricelever.functions.formulas import to_aliased_columns
from pricelever.functions.numbers import EPSILON, snap_to_zero, double
from pricelever.operators import blocks
from pricelever.operators.estimation import fit_partial_stats, fit_least_squares
from pricelever.operators.history import compute_monthly_stats
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import merge
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# Below this residual price variation, prices are treated as collinear with the product and month effects.
MIN_RESIDUAL_SXX = 1e-4


def fit_pooled_slopes(fits: DataFrame) -> DataFrame:
    """Fit one slope per category from within-product price variation (product fixed effects)."""
    category_stats = fits.groupBy("category").agg(
        *to_aliased_columns(
            n_products="count(*)",
            n="sum(n)",
            sxx="sum(sxx)",
            syy="sum(if(flat_demand, 0D, syy))",
            sxy="sum(if(flat_demand, 0D, sxy))",
            flat_demand="every(flat_demand)",
        )
    )
    return fit_least_squares(category_stats, degrees="n - n_products - 1").select(
        "category",
        "n_products",
        "n",
        *to_aliased_columns(
            elasticity=snap_to_zero("slope"),
            stderr=snap_to_zero("stderr"),
            r2=snap_to_zero("exact_r2"),
        ),
    )


def _heterogeneity_terms(
    state: np.ndarray, slope: np.ndarray, variance: np.ndarray
) -> list[np.ndarray]:
    between_variance, mean = state
    weight = 1 / (variance + between_variance)
    residual = slope - mean
    weighted_residual = weight * residual
    return [
        np.ones_like(weight),
        weight,
        weighted_residual,
        weighted_residual * residual,
        weight * weight,
        weight * weighted_residual,
        weighted_residual * weighted_residual,
    ]


def _heterogeneity_update(
    state: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Take a Newton step on 1/Q, which is concave and nearly linear, so the iteration converges from below."""
    between_variance, mean = state
    count, sum_w, sum_wr, sum_wr2, sum_w2, sum_w2r, sum_w2r2 = sums
    mean_shift = sum_wr / sum_w
    q = sum_wr2 - mean_shift * sum_wr
    neg_derivative = (
        sum_w2r2 - 2 * mean_shift * sum_w2r + mean_shift * mean_shift * sum_w2
    )
    step = np.where(
        (count > 1) & (q > count - 1) & (neg_derivative > 0),
        (q / (count - 1) - 1) * q / neg_derivative,
        0.0,
    )
    return (
        np.stack([between_variance + step, mean + mean_shift]),
        step <= 1e-10 * between_variance,
    )


def fit_partially_pooled_slopes(fits: DataFrame) -> DataFrame:
    """Shrink each slope towards its category mean, with more shrinkage for less precise slopes.

    The between-product variance in each category uses the Paule and Mandel (1982) estimator: the
    variance at which Q, the weighted sum of squared slope deviations, equals its degrees of freedom.
    Fits with no sampling error cannot be weighted and are excluded.
    """
    noisy_fits = fits.filter(f"NOT flat_demand AND exact_r2 < 1 - {double(EPSILON)}")
    products = materialize(
        noisy_fits.select(
            "product",
            "category",
            "elasticity",
            "slope",
            *to_aliased_columns(variance="stderr * stderr"),
        )
    )
    sizes = materialize(
        products.groupBy("category").agg(*to_aliased_columns(n="count(*)"))
    )
    initial_state = {"between_variance": 0.0, "category_mean": 0.0}
    algorithm = blocks.IterativeAlgorithm(
        initial_state, _heterogeneity_terms, _heterogeneity_update
    )
    category_params = blocks.solve(
        algorithm, products, sizes, "category", "product", ["slope", "variance"]
    )
    pooled_expr = "category_mean + (slope - category_mean) * between_variance / (between_variance + variance)"
    return salted_join(
        products, materialize(category_params), ["category"], salt="product"
    ).select(
        "product",
        "category",
        "elasticity",
        "category_mean",
        "between_variance",
        *to_aliased_columns(pooled_elasticity=pooled_expr),
    )


def _compute_month_cross_products(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield each batch's weighted cross-products of observation counts, per category and pair of months."""
    for batch in batches:
        for category, products in batch.groupby("category"):
            months, month_idx = np.unique(
                np.concatenate(products["months"].to_list()), return_inverse=True
            )
            product_idx = np.repeat(
                np.arange(len(products)), products["months"].map(len)
            )
            counts = np.zeros((len(products), len(months)))
            counts[product_idx, month_idx] = np.concatenate(
                products["counts"].to_list()
            )
            cross_products = np.triu(
                counts.T @ (counts / counts.sum(axis=1, keepdims=True)), 1
            )
            i, j = cross_products.nonzero()
            yield pd.DataFrame(
                {
                    "category": category,
                    "month": months[i],
                    "other": months[j],
                    "link": cross_products[i, j],
                }
            )


def _solve_month_effects(system: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's normal equations for its month effects and return the sxx and sxy they explain."""
    totals = system[system["link"].isna()].sort_values("month")
    cross_products = system[system["link"].notna()]
    matrix = np.zeros((len(totals), len(totals)))
    i, j = (
        np.searchsorted(totals["month"], cross_products[column])
        for column in ("month", "other")
    )
    matrix[i, j] = matrix[j, i] = -cross_products["link"]
    degree = -matrix.sum(axis=1)
    np.fill_diagonal(matrix, degree)
    # The effects are identified only up to a constant per connected component of months.
    scale = 1 / np.sqrt(np.where(degree > 0, degree, 1))
    effects = (
        scale
        * np.linalg.lstsq(
            matrix * np.outer(scale, scale), scale * totals["dx"], rcond=1e-12
        )[0]
    )
    explained = {
        "month_sxx": effects @ totals["dx"],
        "month_sxy": effects @ totals["dy"],
    }
    return system[["category"]].head(1).assign(n_months=len(totals), **explained)


def fit_two_way_fixed_effects(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one slope per category with product and month fixed effects.

    Demeaning by product removes the product effects. That leaves one equation per month regardless of
    the number of products, so the solution is exact without alternating passes over the data.
    """
    partial_stats = materialize(
        compute_monthly_stats(df, settings, ["product", "category"])
    )
    monthly_stats = merge(
        partial_stats.filter("month IS NOT NULL"), ["product", "month"]
    )
    series_expr = "collect_list(struct(unix_date(month) AS month, n, sum_x, sum_y))"
    products = materialize(
        merge(monthly_stats, ["product"], series=series_expr)
        .select(
            "product",
            "n",
            "sxx",
            "sxy",
            "series",
            *to_aliased_columns(mean_x="sum_x / n", mean_y="sum_y / n"),
        )
        .join(
            fit_partial_stats(partial_stats, settings).select("product", "category"),
            "product",
        )
    )
    within_stats = products.groupBy("category").agg(
        *to_aliased_columns(
            n="sum(n)", n_products="count(*)", sxx="sum(sxx)", sxy="sum(sxy)"
        )
    )
    month_totals = (
        products.selectExpr("category", "mean_x", "mean_y", "inline(series)")
        .groupBy("category", "month")
        .agg(
            *to_aliased_columns(
                dx="sum(sum_x - n * mean_x)", dy="sum(sum_y - n * mean_y)"
            )
        )
    )
    cross_products = (
        products.select(
            "category", *to_aliased_columns(months="series.month", counts="series.n")
        )
        .mapInPandas(
            _compute_month_cross_products,
            "category STRING, month INT, other INT, link DOUBLE",
        )
        .groupBy("category", "month", "other")
        .agg(*to_aliased_columns(link="sum(link)"))
    )
    explained = (
        month_totals.unionByName(cross_products, allowMissingColumns=True)
        .groupBy("category")
        .applyInPandas(
            _solve_month_effects,
            "category STRING, n_months BIGINT, month_sxx DOUBLE, month_sxy DOUBLE",
        )
    )
    slope = f"if(sxx - month_sxx < {double(MIN_RESIDUAL_SXX)}, NULL, (sxy - month_sxy) / (sxx - month_sxx))"
    return within_stats.join(explained, "category").select(
        "category",
        "n",
        "n_products",
        "n_months",
        *to_aliased_columns(elasticity=snap_to_zero(slope)),
    )
