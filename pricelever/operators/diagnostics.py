"""Regression diagnostics that supplement the reliability flag of a fitted slope."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions.dates import start_of_day_literal
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.functions.student_t import two_sided_p_value
from pricelever.operators.estimation import (
    fit_groups,
    fit_rows,
    fit_partial_stats,
    filter_reliable,
    with_confidence_interval,
)
from pricelever.operators.history import compute_monthly_stats
from pricelever.operators.ordering import (
    RunningAggregate,
    accumulate_slices,
    assign_range_slices,
)
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize


def compute_significance(
    fits: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run a t-test of each slope against zero, with Benjamini-Hochberg q-values over the whole catalogue."""
    p_value_expr = f"""CASE
        WHEN flat_demand THEN 1D WHEN stderr = 0 THEN 0D ELSE {two_sided_p_value("slope / stderr", "n - 2")}
    END"""
    # Materialize first: a p-value recomputed after executor loss could differ in its last digit
    # and cross a slice boundary.
    p_values = materialize(
        fits.select(
            "product", "elasticity", "reliable", *to_aliased_columns(p=p_value_expr)
        )
    )
    num_tests = p_values.count()
    order_by = [desc("p"), "product"]
    ranked = accumulate_slices(
        assign_range_slices(p_values, order_by),
        [],
        order_by,
        from_top=RunningAggregate("sum", "1"),
    )
    adjusted = accumulate_slices(
        ranked,
        [],
        order_by,
        q=RunningAggregate("min", f"p * ({num_tests} / ({num_tests} - from_top + 1))"),
    )
    return adjusted.select(
        "product",
        "elasticity",
        "reliable",
        *to_aliased_columns(
            p_value=snap_to_zero("p"),
            q_value=snap_to_zero("q"),
            significant=f"q <= {double(false_discovery_rate)}",
        ),
    )


def compute_clustered_intervals(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute standard errors and confidence intervals robust to heteroskedasticity and within-month correlation.

    Each month's score is derived from its sufficient statistics and the product's fit, so the input is scanned once.
    """
    months_expr = "collect_list(struct(n, sum_x / n AS x, sum_y / n AS y, sxx, sxy))"
    fits = fit_partial_stats(
        compute_monthly_stats(df, settings), settings, months=months_expr
    )
    score_expr = "m.sxy - slope * m.sxx + m.n * (m.x - mean_x) * (m.y - mean_y - slope * (m.x - mean_x))"
    squared_scores_expr = (
        f"aggregate(months, 0D, (total, m) -> total + pow({score_expr}, 2))"
    )
    small_sample_correction = "n_clusters / (n_clusters - 1) * try_divide(n - 1, n - 2)"
    clustered = add_derived_columns(
        fits.drop("stderr", "slope_low", "slope_high"),
        n_clusters="bigint(size(months))",
        stderr=f"CASE WHEN n_clusters > 1 THEN if(flat_demand, 0D, sqrt({small_sample_correction} * {squared_scores_expr}) / sxx) END",
    )
    return with_confidence_interval(clustered, settings).select(
        "product",
        "elasticity",
        "n_clusters",
        *to_aliased_columns(
            stderr=snap_to_zero("stderr"),
            ci_low=snap_to_zero("slope_low"),
            ci_high=snap_to_zero("slope_high"),
        ),
    )


def compute_leave_one_out_ranges(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the minimum and maximum leave-one-out slope for each reliable product.

    Each of the n slopes is derived by subtracting one row's contribution from the product's sums, without refitting.
    The exception is a high-leverage row that accounts for nearly all the price variance (at most one per product).
    Subtracting it would cause catastrophic cancellation, so that slope is fitted directly on the remaining rows.
    """
    product_stats = materialize(compute_statistics(df, ["product"], settings))
    fits = filter_reliable(fit_groups(product_stats, settings))
    fit_params = fits.select(
        "product", "n", "elasticity", "mean_x", "mean_y", "sxx", "sxy"
    )
    leave_one_out = add_derived_columns(
        salted_join(
            df,
            fit_params,
            ["product"],
            salt="price, demand, spark_partition_id()",
            sizes=product_stats,
        ),
        dx="ln(price) - mean_x",
        dy="ln(demand) - mean_y",
        other_sxx="sxx - dx * dx * n / (n - 1)",
        ordinary="other_sxx > 0.1 * sxx",
        slope_without="if(ordinary, (sxy - dx * dy * n / (n - 1)) / other_sxx, NULL)",
        ordinary_dy="if(ordinary, dy, NULL)",
    )
    refit_slope_expr = """CASE
        WHEN every(ordinary) THEN NULL
        WHEN min(ordinary_dy) = max(ordinary_dy) THEN 0D
        ELSE regr_slope(ordinary_dy, dx)
    END"""
    ranges = leave_one_out.groupBy("product", "n", "elasticity").agg(
        *to_aliased_columns(
            lowest=f"least(min(slope_without), {refit_slope_expr})",
            highest=f"greatest(max(slope_without), {refit_slope_expr})",
        )
    )
    return add_derived_columns(
        ranges,
        min_slope=snap_to_zero("lowest"),
        max_slope=snap_to_zero("highest"),
        fragile=f"lowest < {double(settings.min_slope)} OR highest > {double(settings.max_slope)}",
    ).drop("lowest", "highest")


def backtest(
    df: DataFrame, split_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit on rows before `split_date` and compare holdout RMSE of ln(demand) with a mean-only baseline.

    Errors are derived from the test set's sufficient statistics, which avoids a row-level join to the fits.
    """
    train_fits = fit_rows(
        df.filter(f"observed_at < {start_of_day_literal(split_date)}").drop("category"),
        settings,
    )
    test_stats = compute_statistics(
        df.filter(f"observed_at >= {start_of_day_literal(split_date)}"),
        ["product"],
        settings,
    )
    fit_params = train_fits.select(
        "product",
        "reliable",
        "slope",
        *to_aliased_columns(n_train="n", x0="mean_x", y0="mean_y"),
    )
    errors = add_derived_columns(
        test_stats.join(fit_params, "product"),
        scatter="syy - 2 * slope * sxy + slope * slope * sxx",
        # For a perfect fit the subtraction leaves only floating-point error, so treat it as zero.
        variance="if(scatter > 1e-12 * syy, scatter / n, 0D)",
        bias="mean_y - y0 - slope * (mean_x - x0)",
    )
    return errors.select(
        "product",
        "n_train",
        *to_aliased_columns(n_test="n"),
        "reliable",
        *to_aliased_columns(
            rmse_model=snap_to_zero("sqrt(variance + bias * bias)"),
            rmse_flat=snap_to_zero("sqrt(syy / n + pow(mean_y - y0, 2))"),
        ),
    )
