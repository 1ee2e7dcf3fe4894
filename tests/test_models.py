"""Validate the statistical jobs against brute-force references, known simulated effects and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from pricelever.operators import (
    attributes,
    blocks,
    bootstrap,
    context,
    debiasing,
    pooling,
    skew,
    timelines,
)
from pricelever.plans import modelling, preparation, reporting
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    CURVES,
    add_parquet_file,
    day_timestamp,
    estimates,
    make_df,
    make_observations,
    curve_points,
    read_rows,
)

# Synthetic products that tend to break iterative fits.
EDGE_CASE_CURVES = {
    "cents": {
        999.97: [5, 9, 0, 7, 3],
        999.98: [4, 6, 8, 2],
        999.99: [1, 3, 0, 0, 5, 2],
    },
    "burst": {10: [20, 22, 19, 21, 900], 11: [17, 16, 18, 15], 12: [12, 13, 14, 11]},
    "typo": {49.98: [5, 6, 7, 8, 9, 4], 49.99: [6, 5, 7, 3, 8, 9], 499.9: [1]},
    "flat but for zeros": {1: [7] * 4, 2: [7] * 4 + [0], 4: [7] * 4 + [0] * 3},
    "inliers share a price": {10: [50] * 30, 9: [500], 11.5: [480]},
}


@pytest.fixture(scope="module")
def awkward_dir(rough_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    synthetic_rows = [
        {**row, "obs_id": -1 - row["obs_id"]}
        for row in make_observations(curve_points(CURVES | EDGE_CASE_CURVES))
    ]
    for table_name in ("promotions", "unit_costs"):
        add_parquet_file(data_dir, table_name, read_rows(rough_dir, table_name))
    return add_parquet_file(
        data_dir,
        "price_observations",
        read_rows(rough_dir, "price_observations") + synthetic_rows,
    )


def load_fitted_rows(data_dir):
    fits = brute_force.run_statement(data_dir, "product_fits").set_index("product")
    rows = brute_force.run_statement(data_dir, "clean_rows").drop(columns="category")
    return rows.join(fits[["category", "reliable"]], on="product", how="inner")


def assert_values_by_key(result, key, column, expected):
    assert dict(result.select(key, column).collect()) == pytest.approx(
        expected, rel=1e-6, abs=1e-8
    )


def test_controlled_slopes_match_brute_force(spark, awkward_dir):
    products = brute_force.run_statement(awkward_dir, "observation_context").groupby(
        "product"
    )
    eligible = [
        (product, rows)
        for product, rows in products
        if len(rows) >= 12 and rows["price"].nunique() >= 3
    ]
    expected = {
        product: brute_force.controlled_slope(rows) for product, rows in eligible
    }
    assert_values_by_key(
        modelling.controlled_elasticity(spark, awkward_dir),
        "product",
        "elasticity",
        expected,
    )


def test_slope_is_null_when_price_is_collinear_with_time(spark, tmp_path):
    rows = make_observations(curve_points({"seasonal": CURVES["scattered"]}))
    add_parquet_file(
        tmp_path,
        "price_observations",
        [
            {**row, "observed_at": day_timestamp(40 * float(row["price"]))}
            for row in rows
        ],
    )
    data_dir = add_parquet_file(tmp_path, "promotions", [])
    assert modelling.controlled_elasticity(spark, data_dir).first().elasticity is None
    assert_same_rows(
        modelling.two_way_fixed_effects(spark, data_dir), [("", 12, 1, 3, None)]
    )


def test_slopes_within_standard_error_are_fully_pooled(spark):
    fits = [
        (product, "c", slope, slope, 1.0, 0.5, False)
        for product, slope in (("a", -2.0), ("b", -2.2))
    ]
    fit_schema = "elasticity DOUBLE, slope DOUBLE, stderr DOUBLE, exact_r2 DOUBLE, flat_demand BOOLEAN"
    pooled = pooling.fit_partially_pooled_slopes(
        make_df(spark, fits, f"product STRING, category STRING, {fit_schema}")
    )
    assert_same_rows(
        pooled.select("between_variance", "pooled_elasticity"), [(0.0, -2.1)] * 2
    )


@pytest.mark.usefixtures("both_paths")
def test_fit_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PASSES", 1)
    with pytest.raises((ArithmeticError, PythonException), match="had not converged"):
        modelling.count_model_elasticity(spark, small_dir).collect()


def test_bootstrap_block_draws_are_multinomial_and_sum_to_n():
    draws = np.diff(
        [
            bootstrap.count_draws_before(offset, 1000, 7, 20_000)
            for offset in (0, 137, 600, 1000)
        ],
        axis=0,
    )
    probs = np.array([0.137, 0.463, 0.4])
    assert (draws.sum(axis=0) == 1000).all() and draws.mean(axis=1) == pytest.approx(
        1000 * probs, rel=0.005
    )
    assert np.cov(draws) == pytest.approx(
        1000 * (np.diag(probs) - np.outer(probs, probs)), rel=0.08
    )


@pytest.mark.usefixtures("both_paths")
@pytest.mark.parametrize("listed_events", [2, timelines.MAX_LISTED_EVENTS])
def test_context_at_promotion_and_cost_boundaries(spark, monkeypatch, listed_events):
    monkeypatch.setattr(timelines, "MAX_LISTED_EVENTS", listed_events)
    df = make_df(
        spark,
        [("p", day_timestamp(day)) for day in range(7)] * 5,
        "product STRING, observed_at TIMESTAMP_NTZ",
    )
    periods = [
        (day_timestamp(1), day_timestamp(3)),
        (day_timestamp(1), day_timestamp(2)),
        (day_timestamp(4), day_timestamp(0)),
        (day_timestamp(6), None),
    ]
    promotions = make_df(
        spark, [(i, "p", *period) for i, period in enumerate(periods)], "promotions"
    )
    costs = [
        (5, "p", day_timestamp(1), 4.0),
        (6, "p", day_timestamp(1), 3.0),
        (2, "p", day_timestamp(4), 5.0),
        (9, "p", day_timestamp(5), float("inf")),
    ]
    states = [
        (False, None),
        (True, 3.0),
        (True, 3.0),
        (False, 3.0),
        (False, 5.0),
        (False, 5.0),
        (True, 5.0),
    ]
    expected = [
        ("p", day_timestamp(day), *state) for day, state in enumerate(states)
    ] * 5
    assert_same_rows(
        context.with_context(df, promotions, make_df(spark, costs, "unit_costs")),
        expected,
    )


def test_only_products_with_many_events_are_partitioned_by_month(spark, with_options):
    with_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    change_days = {"calm": range(0, 400, 100), "busy": range(0, 400, 4)}
    days = range(0, 400, 10)
    costs = [
        (product, day_timestamp(day), 1.0 + day)
        for product in change_days
        for day in change_days[product]
    ]
    expected = [
        (product, day_timestamp(day), 1.0 + day - day % change_days[product].step)
        for product in change_days
        for day in days
    ]
    df = make_df(
        spark,
        [row[:2] for row in expected],
        "product STRING, observed_at TIMESTAMP_NTZ",
    )
    unit_costs = make_df(
        spark, [(i, *cost) for i, cost in enumerate(costs)], "unit_costs"
    )
    actual = (
        context.with_context(df, unit_costs=unit_costs)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows([row[:3] for row in actual], expected)
    partition_counts = {
        product: len({row.task for row in actual if row.product == product})
        for product in change_days
    }
    assert partition_counts["calm"] == 1 and partition_counts["busy"] > 1


def test_debiasing_materializes_merchant_aggregates_only_for_hot_products(
    spark, with_options, monkeypatch, tmp_path
):
    # Two synthetic products with 60 and 140 rows, spread sparsely across 30 merchants.
    rng = np.random.default_rng(7)
    materialized = []
    materialize = debiasing.materialize
    rows = make_observations(
        (product, *rng.uniform(1, 9, 2)) for product in "a" * 60 + "b" * 140
    )
    add_parquet_file(
        tmp_path,
        "promotions",
        [
            (1, "a", day_timestamp(10), day_timestamp(30)),
            (2, "b", day_timestamp(90), day_timestamp(120)),
        ],
    )
    add_parquet_file(tmp_path, "product_catalog", [("a", None, 1, 1.0)])
    data_dir = add_parquet_file(
        tmp_path,
        "price_observations",
        [row | {"merchant": str(rng.integers(30))} for row in rows],
    )

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(debiasing, "materialize", materialize_spy)
    unsplit = modelling.debiased_elasticity(spark, data_dir).dropna().collect()
    # The input rows, then five folds for each of two products and two families.
    assert len(unsplit) == 2 and [df.count() for df in materialized] == [200, 10, 10]
    with_options({skew.HOT_ROWS_OPTION: "100"})
    assert_same_rows(modelling.debiased_elasticity(spark, data_dir), unsplit)


def test_debiasing_recovers_true_elasticity(spark, tmp_path):
    # Simulate confounding: prices are higher in peak season and at the premium merchant, and lower on promotion.
    rng, rows = np.random.default_rng(6), []
    for product in map(str, range(40)):
        phase = rng.uniform(0, 2 * np.pi)
        for day in rng.uniform(0, 730, 120):
            season = np.sin(2 * np.pi * day_timestamp(day).month / 12 + phase)
            promo = day < 90
            premium = rng.integers(2)
            x = 4 + 0.1 * season - 0.1 * promo + 0.1 * premium + rng.normal(0, 0.05)
            y = (
                12
                - 2 * x
                + 0.6 * season
                + 0.4 * promo
                + 0.5 * premium
                + rng.normal(0, 0.1)
            )
            rows.append(
                (
                    len(rows),
                    product,
                    None,
                    str(np.exp(x)),
                    str(np.exp(y)),
                    str(premium),
                    day_timestamp(day),
                    day_timestamp(day),
                )
            )
    add_parquet_file(
        tmp_path,
        "promotions",
        [(i, str(i), day_timestamp(0), day_timestamp(90)) for i in range(40)],
    )
    add_parquet_file(
        tmp_path,
        "product_catalog",
        [(str(i), None, i % 5 or None, 1.0) for i in range(30)],
    )
    result = modelling.debiased_elasticity(
        spark, add_parquet_file(tmp_path, "price_observations", rows)
    ).toPandas()
    assert len(result) == 40 and result["naive_elasticity"].mean() > 0
    assert result["elasticity"].mean() == pytest.approx(-2, abs=0.1)
    assert ((result["ci_low"] < -2) & (result["ci_high"] > -2)).mean() >= 0.85


def test_demand_model_beats_product_mean_baseline(spark, medium_dir):
    rows = brute_force.run_statement(medium_dir, "clean_rows")
    result = modelling.demand_model(spark, medium_dir).toPandas()
    training = rows[rows["observed_at"] < "2025-07-01"]
    baseline = (
        result["product"]
        .map(training.groupby("product")["y"].mean())
        .fillna(training["y"].mean())
    )
    assert sorted(result["obs_id"]) == sorted(
        set(rows.loc[rows["observed_at"] >= "2025-07-01", "obs_id"])
    )
    errors = [
        np.linalg.norm(result["log_demand"] - predicted)
        for predicted in (result["predicted_log_demand"], baseline)
    ]
    assert errors[0] < 0.95 * errors[1]


def test_demand_model_has_no_target_leakage(spark, rough_dir, tmp_path):
    before = modelling.demand_model(spark, rough_dir).drop("log_demand").collect()
    holdout_ids = {row.obs_id for row in before}
    rows = read_rows(rough_dir, "price_observations")
    rows = [
        {**row, "demand": "5"} if row["obs_id"] in holdout_ids else row for row in rows
    ]
    add_parquet_file(tmp_path, "promotions", read_rows(rough_dir, "promotions"))
    after = modelling.demand_model(
        spark, add_parquet_file(tmp_path, "price_observations", rows)
    )
    assert_same_rows(after.drop("log_demand"), before)


def test_cold_start_beats_median_baseline(spark, large_dir):
    result = modelling.cold_start_elasticity(spark, large_dir).toPandas()
    known = result.dropna()["known_elasticity"]
    predicted = result.dropna()["predicted_elasticity"]
    assert result["predicted_elasticity"].between(-10, -0.05).all()
    assert (known - predicted).abs().mean() < 0.97 * (
        known - known.median()
    ).abs().mean()


def test_cold_start_learns_high_cardinality_family_effects(spark):
    true_elasticities = -np.exp(np.random.default_rng(3).uniform(-1, 2, 1500))
    catalog_rows = [
        (f"item {i}", None, i // 6, 10.0) for i in range(6 * len(true_elasticities))
    ]
    estimates_df = estimates(
        spark,
        [
            {"product": row[0], "elasticity": float(true_elasticities[row[2]])}
            for row in catalog_rows
        ],
    )
    result = attributes.predict_elasticities(
        make_df(spark, catalog_rows, "product_catalog"), estimates_df
    ).toPandas()
    known = result["known_elasticity"]
    predicted = result["predicted_elasticity"]
    assert (known - predicted).abs().mean() < 0.25 * (
        known - known.median()
    ).abs().mean()


def test_estimator_scorecard_matches_reference(spark, medium_dir):
    def to_product_series(result, column="elasticity"):
        return result.toPandas().set_index("product")[column].dropna()

    fitted = brute_force.run_statement(medium_dir, "estimate_elasticities").set_index(
        "product"
    )
    experimental = brute_force.run_statement(medium_dir, "settled_tests").set_index(
        "product"
    )["elasticity"]
    methods = {
        "plain": fitted["elasticity"],
        "reliable": fitted.query("reliable")["elasticity"],
        "controlled": to_product_series(
            modelling.controlled_elasticity(spark, medium_dir)
        ),
        "instrumented": to_product_series(
            modelling.instrumented_elasticity(spark, medium_dir).filter(
                "NOT weak_instrument"
            )
        ),
        "pooled": to_product_series(
            modelling.partial_pooling(spark, medium_dir), "pooled_elasticity"
        ),
    }
    expected = []
    for method, estimated in methods.items():
        aligned = pd.DataFrame(
            {"own": estimated, "plain": methods["plain"], "tested": experimental}
        ).dropna()
        errors = [
            float((aligned[column] - aligned["tested"]).abs().median())
            for column in ("own", "plain")
        ]
        expected.append(
            (
                method,
                len(aligned),
                *errors,
                100 * ((aligned["own"] < -1) == (aligned["tested"] < -1)).mean(),
            )
        )
    assert_same_rows(modelling.estimator_scorecard(spark, medium_dir), expected)


def test_cold_start_has_no_target_leakage(spark):
    catalog = make_df(
        spark, [(f"lens {i}", None, None, 0.0) for i in range(30)], "product_catalog"
    )

    def predict(first_label):
        labels = [first_label] + [-1.0 - i / 10 for i in range(19)]
        estimates_df = estimates(
            spark,
            [
                {"product": f"lens {i}", "elasticity": label}
                for i, label in enumerate(labels)
            ],
        )
        return dict(
            attributes.predict_elasticities(catalog, estimates_df)
            .drop("known_elasticity")
            .collect()
        )

    baseline, perturbed = predict(-1.0), predict(-9.0)
    assert baseline != perturbed and baseline["lens 0"] == perturbed["lens 0"]


def test_categories_are_learned_from_titles(spark, medium_dir):
    result = modelling.impute_categories(spark, medium_dir).toPandas()
    labelled = result.dropna(subset="known_category")
    assert result["predicted_category"].isin(labelled["known_category"]).all()
    assert (labelled["known_category"] == labelled["predicted_category"]).mean() > 0.75


def test_category_prediction_has_no_target_leakage(spark):
    rows = [(f"word{i}", f"only {i}", 1.0, 1.0) for i in range(30)] + [
        ("★", None, 1.0, 1.0)
    ]
    panel = make_df(
        spark, rows, "product STRING, category STRING, price DOUBLE, demand DOUBLE"
    )
    result = attributes.predict_categories(panel)
    assert (
        result.filter(
            "predicted_category IS NOT NULL AND NOT predicted_category <=> known_category"
        ).count()
        == 31
    )


def assert_is_quantile(value, population, quantile, tolerance):
    assert value in population
    assert (population < value).mean() <= quantile + tolerance and (
        population <= value
    ).mean() >= quantile - tolerance


def test_category_sketches_are_within_error_bounds(spark, medium_dir):
    categories = (
        brute_force.run_statement(medium_dir, "clean_rows")
        .fillna({"category": "none"})
        .groupby("category")
    )
    result = (
        preparation.approx_category_profile(spark, medium_dir).fillna("none").collect()
    )
    assert len(result) == len(categories)
    for row in result:
        rows = categories.get_group(row.category)
        assert row.n_rows == len(rows)
        assert [row.n_products, row.n_prices] == pytest.approx(
            list(rows[["product", "price"]].nunique()), rel=0.03
        )
        for percentile in (10, 50, 90):
            assert_is_quantile(
                row[f"price_p{percentile}"],
                rows["price"].to_numpy(),
                percentile / 100,
                0.002,
            )


def test_elasticity_quantiles_are_within_error_bounds(spark, medium_dir):
    fitted = brute_force.run_statement(medium_dir, "estimate_elasticities")
    scopes = {
        "fitted": fitted["elasticity"].to_numpy(),
        "reliable": fitted.query("reliable")["elasticity"].to_numpy(),
    }
    result = reporting.approx_elasticity_quantiles(spark, medium_dir).collect()
    assert len(result) == 38
    for scope, percentile, size, value in result:
        assert size == len(scopes[scope])
        assert_is_quantile(value, scopes[scope], percentile / 100, 0.002)
