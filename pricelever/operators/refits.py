"""Huber and Poisson demand regressions, fitted with Newton's method.

Prices are standardised within each product first. That keeps the steps well conditioned even when a
product's prices differ only by cents.
"""

import numpy as np
from pyspark.sql import DataFrame

from pricelever.functions.formulas import to_aliased_columns
from pricelever.operators import blocks, cleaning
from pricelever.operators.estimation import fit_groups
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# The loss is linear for residuals beyond this many standard deviations, giving 95% efficiency on normal noise.
HUBER_THRESHOLD = 1.345
# The Huber loss has zero curvature for outliers. A small value keeps the step finite when all inliers share one price.
OUTLIER_CURVATURE = 1e-6
MIN_SCALE = 1e-6
MAX_STEP_SIZE = 2
STEP_TOLERANCE = 1e-10

# Solver state: the current coefficients in standardised units, their loss and the trial step.
_INITIAL_STATE = {
    "intercept": 0.0,
    "standard_slope": 0.0,
    "loss": np.inf,
    "intercept_step": 0.0,
    "slope_step": 0.0,
}


def _predict_with_trial_step(state: np.ndarray, x: np.ndarray) -> np.ndarray:
    intercept, slope, _, intercept_step, slope_step = state
    return intercept + intercept_step + (slope + slope_step) * x


def _newton_terms(
    x: np.ndarray, loss: np.ndarray, neg_gradient: np.ndarray, curvature: np.ndarray
) -> list[np.ndarray]:
    """Return each point's contribution to the loss, negative gradient and Hessian."""
    return [
        loss,
        neg_gradient,
        neg_gradient * x,
        curvature,
        curvature * x,
        curvature * x * x,
    ]


def _newton_update(
    state: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Accept the trial step and propose the next one if the loss did not increase; otherwise halve the step."""
    intercept, slope, best_loss, intercept_step, slope_step = state
    loss, g0, g1, h00, h01, h11 = sums
    determinant = h00 * h11 - h01 * h01
    step = np.stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0]) / determinant
    # Cap the step size: where the loss is nearly flat, a full step would overshoot and need many backtracking passes.
    coef_scale = 1 + np.abs(intercept) + np.abs(slope)
    step /= np.maximum(np.abs(step).max(axis=0) / (MAX_STEP_SIZE * coef_scale), 1)
    accepted_state = np.stack(
        [intercept + intercept_step, slope + slope_step, loss, *step]
    )
    backtracked_state = np.stack(
        [intercept, slope, best_loss, intercept_step / 2, slope_step / 2]
    )
    improved = (loss <= best_loss + 1e-12 * np.abs(best_loss)) & np.isfinite(
        accepted_state
    ).all(axis=0)
    next_state = np.where(improved, accepted_state, backtracked_state)
    return next_state, np.abs(next_state[3:]).max(axis=0) < STEP_TOLERANCE * coef_scale


def _huber_terms(
    state: np.ndarray, copies: np.ndarray, x: np.ndarray, y: np.ndarray
) -> list[np.ndarray]:
    residual = y - _predict_with_trial_step(state, x)
    clipped = np.clip(residual, -HUBER_THRESHOLD, HUBER_THRESHOLD)
    curvature = np.where(clipped == residual, 1.0, OUTLIER_CURVATURE)
    return _newton_terms(
        x,
        copies * clipped * (residual - clipped / 2),
        copies * clipped,
        copies * curvature,
    )


def _poisson_terms(
    state: np.ndarray, copies: np.ndarray, x: np.ndarray, total: np.ndarray
) -> list[np.ndarray]:
    log_rate = _predict_with_trial_step(state, x)
    expected = copies * np.exp(log_rate)
    return _newton_terms(x, expected - total * log_rate, total - expected, expected)


def count_distinct_points(df: DataFrame) -> DataFrame:
    """Return each product's distinct (price, demand) pairs, with their row count in `copies`."""
    return df.groupBy("product", "price", "demand").agg(
        *to_aliased_columns(copies="count(*)")
    )


def fit_huber_slopes(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Refit each fitted product's slope with the Huber loss, scaled by its least-squares residuals."""
    product_stats = materialize(compute_statistics(df, ["product"], settings))
    ols_fits = fit_groups(product_stats, settings).select(
        *("product", "n", "elasticity", "slope", "mean_x", "mean_y"),
        *to_aliased_columns(spread="sqrt(sxx / n)", scale="stderr * sqrt(sxx)"),
    )
    residual = "(ln(demand) - mean_y - slope * (ln(price) - mean_x))"
    value_exprs = [
        "copies",
        "(ln(price) - mean_x) / spread",
        f"if(scale < {MIN_SCALE}, 0, {residual} / scale)",
    ]
    algorithm = blocks.IterativeAlgorithm(_INITIAL_STATE, _huber_terms, _newton_update)
    huber_fits = blocks.solve(
        algorithm,
        count_distinct_points(df),
        ols_fits,
        "product",
        "price, demand",
        value_exprs,
        product_stats,
    )
    return huber_fits.select(
        "product",
        "n",
        "elasticity",
        *to_aliased_columns(
            robust_elasticity="slope + standard_slope * scale / spread"
        ),
    )


def fit_poisson_slopes(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Refit each fitted product's slope with a Poisson regression, including zero-demand rows."""
    valid_df = cleaning.drop_missing(cleaning.coerce_numeric(raw_df)).filter(
        "price > 0 AND demand >= 0"
    )
    # Null the measures of zero-demand rows to exclude them from the least-squares fit but not from the row count.
    masked_df = valid_df.select(
        "product",
        *to_aliased_columns(
            price="if(demand > 0, price, NULL)", demand="nullif(demand, 0)"
        ),
    )
    product_stats = materialize(
        compute_statistics(masked_df, ["product"], settings, n_rows="count(*)")
    )
    ols_fits = fit_groups(product_stats, settings).select(
        *("product", "n_rows", "elasticity", "mean_x", "flat_demand"),
        *to_aliased_columns(
            n_zero="n_rows - n",
            spread="sqrt(sxx / n)",
            level="mean_demand * (n / n_rows)",
            n="n_rows",
        ),
    )
    # Aggregate by price, since the likelihood depends only on the row count and total demand at each price.
    price_totals = valid_df.groupBy("product", "price").agg(
        *to_aliased_columns(copies="count(*)", total="sum(demand)")
    )
    value_exprs = ["copies", "(ln(price) - mean_x) / spread", "total / level"]
    algorithm = blocks.IterativeAlgorithm(
        _INITIAL_STATE, _poisson_terms, _newton_update
    )
    row_counts = product_stats.select("product", *to_aliased_columns(n="n_rows"))
    poisson_fits = blocks.solve(
        algorithm, price_totals, ols_fits, "product", "price", value_exprs, row_counts
    )
    slope = "if(flat_demand AND n_zero = 0, 0D, standard_slope / spread)"
    return poisson_fits.select(
        "product",
        "n_rows",
        "n_zero",
        "elasticity",
        *to_aliased_columns(count_elasticity=slope),
    )
