"""End-to-end job tests on small synthetic datasets, with results computed by hand or known by construction."""

import itertools
import json
import math
from datetime import date, datetime

import numpy as np
import pytest

from pricelever.plans import (
    diagnostics,
    modelling,
    preparation,
    pricing,
    reporting,
    scoring,
)
from tests.comparison import assert_same_rows
from tests.samples import (
    CURVES,
    add_parquet_file,
    day_timestamp,
    make_observations,
    curve_points,
    publish,
)

LN2 = math.log(2)


def month(offset):
    """Return the 15th of the month that is `offset` months after January 2024."""
    return datetime(2024 + offset // 12, 1 + offset % 12, 15)


def write_panel(data_dir, rows):
    """Store rows of product, price, demand and the time at which they were observed and received."""
    pairs = zip(make_observations(row[:3] for row in rows), rows, strict=True)
    records = [
        {**observation, "observed_at": row[3], "received_at": row[3]}
        for observation, row in pairs
    ]
    return add_parquet_file(data_dir, "price_observations", records)


def make_curve_rows(curve_name, timestamp, product="p", scale=1):
    return [
        (product, price, scale * demand, timestamp)
        for _, price, demand in curve_points({curve_name: CURVES[curve_name]})
    ]


def make_price_test_readings(product, control, treatment):
    """Build price test rows from the given demands, with control priced at 10 and treatment at 20."""
    readings = [("control", 10.0, demand) for demand in control] + [
        ("treatment", 20.0, demand) for demand in treatment
    ]
    return [
        (hash((product, i)), 1, product, *reading) for i, reading in enumerate(readings)
    ]


@pytest.fixture
def curves_dir(tmp_path):
    invalid_rows = [("unsold", 5, 0), ("unsold", "N/A", 1), (None, 1, 1)]
    return add_parquet_file(
        tmp_path,
        "price_observations",
        make_observations(invalid_rows + curve_points(CURVES)),
    )


def test_discount_winners(spark, curves_dir):
    expected = [
        (1, "elastic", "", -2.0, 2.33, "elastic", 2.1, 23.5, 11.1),
        (2, "scattered", "", -1.4054, 2.33, "elastic", 2.1, 16.0, 4.4),
        (3, "inelastic", "", -0.5, 7.0, "inelastic", 6.3, 5.4, -5.1),
    ]
    assert_same_rows(pricing.discount_winners(spark, curves_dir), expected)


def test_product_listing_and_verdicts(spark, curves_dir):
    sorted_products = [
        "elastic",
        "extreme",
        "flat",
        "inelastic",
        "noisy",
        "positive",
        "scattered",
        "shallow",
    ]
    reliable_ranks = {"elastic": 1, "inelastic": 2, "scattered": 3}
    expected_listing = [
        (name, rank, reliable_ranks.get(name))
        for rank, name in enumerate(sorted_products, 1)
    ]
    assert_same_rows(reporting.list_products(spark, curves_dir), expected_listing)

    verdicts = dict.fromkeys(reliable_ranks, "reliable") | dict.fromkeys(
        ["flat", "noisy"], "poor_fit"
    )
    verdicts |= {
        "extreme": "too_steep",
        "positive": "positive",
        "shallow": "too_flat",
        "two_prices": "too_few_prices",
    }
    expected = [(name, 12, 12, verdict) for name, verdict in verdicts.items()]
    expected += [("short", 11, 11, "too_few_rows"), ("unsold", 2, 0, "no_clean_rows")]
    assert_same_rows(reporting.product_verdicts(spark, curves_dir), expected)


def test_panel_profile_preview_and_product_support(spark, curves_dir):
    expected_profile = [
        ("raw", 122, 8, 11),
        ("complete", 120, 8, 11),
        ("clean", 119, 8, 10),
        ("qualifying", 96, 8, 8),
    ]
    assert_same_rows(preparation.panel_profile(spark, curves_dir), expected_profile)

    expected_preview = [
        ("raw", rank, rank - 1, price)
        for rank, price in enumerate(["5", "N/A", "1", "1.0", "1.0"], 1)
    ]
    expected_preview += [
        ("qualifying", rank, rank + 2, price)
        for rank, price in enumerate(["1.0"] * 4 + ["2.0"], 1)
    ]
    preview = preparation.preview_observations(spark, curves_dir)
    assert_same_rows(
        preview.select("stage", "rank", "obs_id", "price"), expected_preview
    )

    expected_support = [
        ("elastic", 12, 3, 1.0, 4.0, 7 / 3, 28.0, "", True),
        ("short", 11, 3, 1.0, 4.0, 24 / 11, 332 / 11, "", False),
        ("two_prices", 12, 2, 1.0, 2.0, 1.5, 40.0, "", False),
    ]
    product_filter = "product IN ('elastic', 'short', 'two_prices', 'unsold')"
    assert_same_rows(
        preparation.product_support(spark, curves_dir).filter(product_filter),
        expected_support,
    )


def test_source_fingerprints(spark, tmp_path):
    # The published SHA-256 test vectors for "abc" and for empty input.
    abc_digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    empty_digest = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    files = [
        (9, "a", day_timestamp(0), "abc"),
        (4, "b", day_timestamp(1), "abc"),
        (5, "c", day_timestamp(1), ""),
        (6, "d", day_timestamp(1), None),
    ]
    expected = [
        (9, "a", 3, abc_digest, 4),
        (4, "b", 3, abc_digest, 4),
        (5, "c", 0, empty_digest, 5),
        (6, "d", None, "unknown", None),
    ]
    assert_same_rows(
        preparation.source_fingerprints(
            spark, add_parquet_file(tmp_path, "observation_files", files)
        ),
        expected,
    )


def test_recommendations_and_line_checks_use_published_release(spark, tmp_path):
    estimates = [
        {"product": name, "elasticity": slope}
        for name, slope in (("a", -2.0), ("b", -1.0), ("c", -0.5))
    ]
    publish(
        spark,
        tmp_path / "release",
        [*estimates, {"product": "d", "elasticity": 1.0, "reliable": False}],
    )
    cases = {
        "bad_change": ("a", math.nan),
        "out_of_range": ("a", 0.25),
        "no_estimate": ("z", 0.1),
        "unreliable": ("d", 0.1),
        "extrapolated": ("a", -0.21),
        "ok": ("a", -0.2),
    }
    plan_lines = [
        (i, i, *case, day_timestamp(0)) for i, case in enumerate(cases.values())
    ]
    input_dirs = add_parquet_file(tmp_path, "price_plans", plan_lines), str(
        tmp_path / "release"
    )
    assert_same_rows(
        scoring.plan_line_checks(spark, *input_dirs).select("line_id", "status"),
        enumerate(cases),
    )
    expected_recommendations = [
        ("a", -2.0, "discount", -20, 80.0, 25.0),
        ("b", -1.0, "hold", 0, 100.0, 0.0),
        ("c", -0.5, "raise", 10, 110.0, 4.9),
    ]
    assert_same_rows(
        pricing.price_recommendations(spark, *input_dirs).drop("demand_change_pct"),
        expected_recommendations,
    )


def test_rolling_fit_drift_and_point_in_time_scoring_track_slope_reversal(
    spark, tmp_path
):
    data_dir = write_panel(
        tmp_path,
        make_curve_rows("elastic", month(8))
        + make_curve_rows("positive", month(13))
        + make_curve_rows("positive", month(14)),
    )
    rolling_df = diagnostics.rolling_elasticity(spark, data_dir).select(
        "month_start", "n", "elasticity"
    )
    assert_same_rows(
        rolling_df,
        [
            (date(2024, 9, 1), 12, -2.0),
            (date(2025, 2, 1), 24, 0.0),
            (date(2025, 3, 1), 24, 2.0),
        ],
    )
    assert_same_rows(
        diagnostics.estimate_drift(spark, data_dir),
        [("p", -2.0, 2.0, True, False, "shifted")],
    )

    add_parquet_file(
        tmp_path,
        "whatif_requests",
        [(offset, "p", -0.5, month(offset)) for offset in (8, 9, 13, 14)],
    )
    scored_df = scoring.point_in_time_scoring(spark, data_dir).select(
        "request_id", "elasticity", "revenue_change_pct"
    )
    assert_same_rows(
        scored_df,
        [(8, None, None), (9, -2.0, 100.0), (13, -2.0, 100.0), (14, 0.0, -50.0)],
    )


def test_clustered_standard_error_for_two_months_with_opposite_slopes(spark, tmp_path):
    # The pooled slope is 0. Each month's score has magnitude 2 * (Sxx / 2), so Q = 2 * Sxx^2.
    data_dir = write_panel(
        tmp_path,
        make_curve_rows("elastic", month(0)) + make_curve_rows("positive", month(1)),
    )
    std_error = math.sqrt(2 * 23 / 22 * 2)
    margin_of_error = 1.960201239890626 * std_error
    assert_same_rows(
        diagnostics.clustered_intervals(spark, data_dir),
        [("p", 0.0, 2, std_error, -margin_of_error, margin_of_error)],
    )


def test_backtest_when_demand_doubles(spark, tmp_path):
    # In units of ln 2, holdout log demand is 1 above the fitted line, and 3, 1 and -1 from the training mean.
    data_dir = write_panel(
        tmp_path,
        make_curve_rows("elastic", month(0))
        + make_curve_rows("elastic", month(20), scale=2),
    )
    assert_same_rows(
        diagnostics.holdout_backtest(spark, data_dir),
        [("p", 12, 12, True, LN2, LN2 * math.sqrt(11 / 3))],
    )


def test_instrumental_variable_corrects_for_price_endogeneity(spark, tmp_path):
    cases = list(itertools.product([1, 2], [1, 2], range(3)))
    rows = [
        (
            "p",
            cost * demand_shock,
            (cost * demand_shock) ** -2 * demand_shock**6,
            month(cost),
        )
        for cost, demand_shock, _ in cases
    ]
    add_parquet_file(
        tmp_path,
        "unit_costs",
        [(cost, "p", month(cost), float(cost)) for cost in (1, 2)],
    )
    result = modelling.instrumented_elasticity(spark, write_panel(tmp_path, rows * 2))
    assert_same_rows(result, [("p", 24, 1.0, -2.0, 0.5, False)])


def test_best_known_elasticity_prefers_price_test_results(spark, curves_dir, tmp_path):
    readings = make_price_test_readings(
        "positive", [90, 110], [25, 25]
    ) + make_price_test_readings("inelastic", [90, 110], [200, 200])
    add_parquet_file(
        tmp_path,
        "price_tests",
        readings + make_price_test_readings("noisy", [10, 190], [25, 25]),
    )
    families = {
        "elastic": 1,
        "scattered": 1,
        "new": 1,
        "inelastic": 2,
        "positive": 2,
        "noisy": None,
    }
    add_parquet_file(
        tmp_path,
        "product_catalog",
        [(name, None, family, None) for name, family in families.items()],
    )

    expected_results = [
        ("positive", -2.0, 0.1 / LN2, 2.0),
        ("inelastic", 1.0, 0.1 / LN2, -0.5),
    ]
    expected_results.append(("noisy", -2.0, 0.9 / LN2, -0.161))
    actual = modelling.price_test_elasticity(spark, curves_dir).drop(
        "test_id", "n_control", "n_treatment"
    )
    assert_same_rows(actual, expected_results)
    expected_best = [
        ("positive", "price_tests", -2.0, True),
        ("inelastic", "price_tests", 1.0, False),
        ("elastic", "observations", -2.0, True),
        ("scattered", "observations", -1.4054, True),
        ("new", "family", -1.7027, True),
        ("noisy", "none", None, None),
    ]
    assert_same_rows(modelling.best_known_elasticity(spark, curves_dir), expected_best)
    candidates = {
        row.product: tuple(row)[1:]
        for row in modelling.price_test_candidates(spark, curves_dir).collect()
    }
    assert set(candidates) == {"extreme", "flat", "noisy", "shallow"}
    assert candidates["flat"] == pytest.approx((0.0, 2.33 * 7, 2))


def test_flags_misplaced_decimal_point_and_demand_spike_as_outliers(spark, tmp_path):
    baseline_rows = [("p", 100 + i % 5, 50 + i % 7) for i in range(100)]
    data_dir = add_parquet_file(
        tmp_path,
        "price_observations",
        make_observations([*baseline_rows, ("p", 1020, 52), ("p", 101, 2080)]),
    )
    assert_same_rows(
        preparation.suspect_observations(spark, data_dir).select("obs_id"),
        [(100,), (101,)],
    )


def test_model_card_history(spark, tmp_path):
    def make_card_json(created_at, digest, reliable_count, median):
        summary = {
            "reliable_products": reliable_count,
            "median_reliable_elasticity": median,
        }
        fields = {
            "dataset": "d",
            "created_at": created_at,
            "data_sha256": digest,
            "summary": summary,
        }
        return json.dumps({"schema_version": "1.0", **fields})

    cards = [
        make_card_json("2025-02", "b", 7, -1.5),
        make_card_json("2025-01", "a", 4, -2.25),
        make_card_json("2025-03", "unknown", 0, None),
    ]
    history = reporting.model_card_history(
        spark, add_parquet_file(tmp_path, "model_cards", enumerate([*cards, cards[0]]))
    )
    expected = [
        (1, "d", "2025-01", 4, -2.25, None, None, None, None),
        (0, "d", "2025-02", 7, -1.5, 1, 3, 0.75, True),
        (2, "d", "2025-03", 0, None, 0, -7, None, None),
    ]
    assert_same_rows(history, expected)


def test_cross_price_effects_and_cannibalization_for_two_substitutes(spark, tmp_path):
    # Every pair of prices occurs twice. Demand for a is proportional to b's price; demand for b is independent of a's.
    prices = enumerate(list(itertools.product([1, 2, 4], repeat=2)) * 2)
    rows = [
        row
        for n, (a, b) in prices
        for row in (("a", a, 48 * b / a**2, month(n)), ("b", b, 64 / b**2, month(n)))
    ]
    add_parquet_file(
        tmp_path, "product_catalog", [(name, None, 1, None) for name in "ab"]
    )
    data_dir = write_panel(tmp_path, rows)
    revenue_a = 2.33 * 49
    revenue_b = 2.33 * 28
    expected_effects = [("a", "b", 1, 18, -2.0, 1.0), ("b", "a", 1, 18, -2.0, 0.0)]
    assert_same_rows(pricing.cross_price_effects(spark, data_dir), expected_effects)
    expected_net_gains = [
        ("a", revenue_a / 9, 0, 0.0, revenue_a / 9),
        ("b", revenue_b / 9, 1, revenue_a / 10, revenue_b / 9 - revenue_a / 10),
    ]
    assert_same_rows(
        pricing.discount_cannibalization(spark, data_dir), expected_net_gains
    )

    half_price_lines = [(1, "a"), (2, "b"), (3, "a"), (3, "b")]
    add_parquet_file(
        tmp_path,
        "price_plans",
        [
            (line_id, *case, -0.5, day_timestamp(0))
            for line_id, case in enumerate(half_price_lines)
        ],
    )
    expected_plans = [
        (1, 1, revenue_a, 0.0),
        (2, 1, revenue_b, -revenue_a / 2),
        (3, 2, revenue_a + revenue_b, -revenue_a),
    ]
    assert_same_rows(
        pricing.plan_cannibalization(spark, data_dir),
        [(*plan, plan[2] + plan[3]) for plan in expected_plans],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recovers_family_index_effect_with_skewed_family_sizes(spark, tmp_path):
    families = np.array([0] * 60 + [1 + i // 3 for i in range(120)])
    x = np.random.default_rng(2).normal(0, 0.1, (24, len(families)))
    peer_mask = (families == families[:, None]) & ~np.eye(len(families), dtype=bool)
    y = 4 - 3 * x + 0.8 * x @ peer_mask / peer_mask.sum(axis=0)
    rows = [
        (str(p), 100 * math.exp(x[n, p]), math.exp(y[n, p]), month(n))
        for n, p in np.ndindex(x.shape)
    ]
    add_parquet_file(
        tmp_path,
        "product_catalog",
        [(str(p), None, family, None) for p, family in enumerate(families)],
    )
    add_parquet_file(
        tmp_path,
        "price_plans",
        [(p, 1, str(p), -0.5, day_timestamp(0)) for p in range(20)],
    )
    data_dir = write_panel(tmp_path, rows)
    expected = [
        (str(p), int(family), 2 if family else 59, 24, -3.0, 0.8)
        for p, family in enumerate(families)
    ]
    assert_same_rows(pricing.family_index_elasticity(spark, data_dir), expected)

    expected_loss = 0.0
    for row in (
        reporting.reliable_estimates(spark, data_dir)
        .filter("int(product) < 60")
        .collect()
    ):
        is_discounted = int(row.product) < 20
        revenue = (
            row.avg_price
            * row.avg_demand
            * 0.5 ** (is_discounted * (1 + row.elasticity))
        )
        expected_loss += revenue * (1 - 0.5 ** (0.8 * (20 - is_discounted) / 59))
    assert pricing.plan_cannibalization(
        spark, data_dir
    ).first().cross_gain == pytest.approx(-expected_loss)


def test_promotion_payoff(spark, tmp_path):
    # In March, demand for q is twice its overall level. Promoted product p sells 6 times as much at half price.
    promo_rows = [
        (name, price / 2, demand, timestamp)
        for name, price, demand, timestamp in make_curve_rows(
            "elastic", month(2), scale=6
        )
    ]
    rows = (
        make_curve_rows("elastic", month(0))
        + promo_rows
        + make_curve_rows("elastic", month(0), "always")
    )
    rows += make_curve_rows("elastic", month(0), "q") + make_curve_rows(
        "elastic", month(2), "q", scale=4
    )
    periods = [
        ("p", day_timestamp(60), day_timestamp(70)),
        ("p", day_timestamp(70), day_timestamp(90)),
        ("p", day_timestamp(61), day_timestamp(62)),
        ("q", day_timestamp(80), day_timestamp(1)),
    ]
    add_parquet_file(
        tmp_path,
        "promotions",
        [
            (n, *period)
            for n, period in enumerate([*periods, ("always", day_timestamp(0), None)])
        ],
    )
    expected = [
        ("p", day_timestamp(60), day_timestamp(90), 12, -50.0, 200.0, 50.0),
        ("always", day_timestamp(0), None, 12, None, None, None),
    ]
    assert_same_rows(
        pricing.promotion_payoff(spark, write_panel(tmp_path, rows)), expected
    )
