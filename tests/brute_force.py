"""Slow, single-machine reference implementations of the jobs SQL cannot express, using independent algorithms."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd

from pricelever import statements
from tests.comparison import connect_duckdb


def run_statement(data_dir: str, statement_name: str) -> pd.DataFrame:
    """Run one of the library's reference SQL statements in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statements.load(statement_name)).df()


def bisect(
    is_below_root: Callable[[float], bool],
    low: float,
    high: float,
    iterations: int = 70,
) -> float:
    """Use bisection to find the point between `low` and `high` where `is_below_root` becomes false."""
    for _ in range(iterations):
        midpoint = (low + high) / 2
        low, high = (midpoint, high) if is_below_root(midpoint) else (low, midpoint)
    return low


def residuals(values: np.ndarray, design: np.ndarray) -> np.ndarray:
    """Return the residuals of a least-squares regression of `values` on the `design` matrix."""
    return values - design @ np.linalg.lstsq(design, values, rcond=1e-10)[0]


def controlled_slope(df: pd.DataFrame) -> float | None:
    """Estimate the log price coefficient with an intercept, controlling for promotions and seasonality."""
    angle = 2 * np.pi * df["observed_at"].dt.month.to_numpy() / 12
    design = np.column_stack(
        [np.ones(len(df)), df["on_promo"].astype(float), np.sin(angle), np.cos(angle)]
    )
    x = np.log(df["price"].to_numpy())
    y = np.log(df["demand"].to_numpy())
    x_resid = residuals(x - x.mean(), design)
    return (
        None
        if x_resid @ x_resid < 1e-3 * len(x) * x.var()
        else float(x_resid @ (y - y.mean()) / (x_resid @ x_resid))
    )


def two_way_slope(df: pd.DataFrame) -> float | None:
    """Estimate the log price coefficient with product and month fixed effects, using dummy variables."""
    factors = [df["product"], df["observed_at"].dt.to_period("M")]
    design = np.hstack([pd.get_dummies(factor).to_numpy(float) for factor in factors])
    x_resid, y_resid = (residuals(df[name].to_numpy(), design) for name in "xy")
    return (
        None
        if x_resid @ x_resid < 1e-4
        else float(x_resid @ y_resid / (x_resid @ x_resid))
    )


def huber_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Estimate the Huber regression slope by iteratively reweighted least squares."""
    x = x - x.mean()
    slope, intercept = np.polyfit(x, y, 1)
    scale = math.sqrt(np.sum((y - intercept - slope * x) ** 2) / (len(x) - 2))
    for _ in range(5000 if scale >= 1e-6 else 0):
        weights = 1 / np.maximum(np.abs(y - intercept - slope * x) / (1.345 * scale), 1)
        previous, (slope, intercept) = (slope, intercept), np.polyfit(
            x, y, 1, w=np.sqrt(weights)
        )
        if np.allclose(previous, (slope, intercept), rtol=1e-11, atol=1e-12):
            break
    return float(slope)


def poisson_slope(x: np.ndarray, demand: np.ndarray) -> float:
    """Estimate the Poisson regression slope by matching the fitted and observed demand-weighted mean log price."""
    z = (x - x.mean()) / x.std()

    def compute_fitted_mean(slope: float) -> float:
        return np.average(z, weights=np.exp(slope * z - np.max(slope * z)))

    return bisect(
        lambda slope: compute_fitted_mean(slope) < np.average(z, weights=demand),
        -1e7,
        1e7,
    ) / float(x.std())


def between_variance(slopes: np.ndarray, variances: np.ndarray) -> float:
    """Find the between-slope variance at which the Q statistic equals its degrees of freedom (Paule-Mandel)."""

    def is_below_root(tau_squared: float) -> bool:
        weights = 1 / (variances + tau_squared)
        return (
            np.sum(weights * (slopes - np.average(slopes, weights=weights)) ** 2)
            > len(slopes) - 1
        )

    return (
        bisect(is_below_root, 0.0, float(slopes.var(ddof=1)), 100)
        if len(slopes) > 1
        else 0.0
    )


def t_tail(t: float, dof: int) -> float:
    """Compute the two-sided p-value P(|T| >= |t|) by integrating the t density after a trigonometric substitution."""
    nodes, weights = _QUADRATURE
    start = math.atan(abs(t) / math.sqrt(dof))
    half_width = (min(math.pi / 2, start + 12 / math.sqrt(dof)) - start) / 2
    area = half_width * np.sum(
        weights * np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
    )
    return float(
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


_QUADRATURE = np.polynomial.legendre.leggauss(200)


def resampled_slopes(x: np.ndarray, y: np.ndarray, n_resamples: int) -> np.ndarray:
    """Compute bootstrap slopes, excluding resamples with only one distinct price."""
    indices = np.random.default_rng(7).integers(len(x), size=(n_resamples, len(x)))
    indices = indices[np.ptp(x[indices], axis=1) > 0]
    centred = x[indices] - x[indices].mean(axis=1, keepdims=True)
    return np.sum(centred * y[indices], axis=1) / np.sum(centred * centred, axis=1)


def greedy_gain(estimates: pd.DataFrame, budget: float) -> float:
    """Sum the gains of five-point discount steps, taken in descending ROI order until one would exceed the budget."""
    discounts, steps = np.arange(0, 55, 5) / 100, []
    for row in estimates[estimates["elasticity"] < -1].itertuples():
        base_revenue = row.avg_price * row.avg_demand
        spend = np.diff(base_revenue * discounts * (1 - discounts) ** row.elasticity)
        gain = np.diff(base_revenue * (1 - discounts) ** (1 + row.elasticity))
        steps += zip(gain / spend, spend, gain, strict=True)
    _, spend, gain = np.array(sorted(steps, reverse=True)).T
    return float(gain[np.cumsum(spend) <= budget].sum())
