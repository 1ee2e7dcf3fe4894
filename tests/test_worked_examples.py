"""Tests for reports, alternative panels and streaming jobs on small synthetic inputs with hand-computed results."""

import itertools
import math
from datetime import date

import pytest

from pricelever.plans import (
    fitting,
    modelling,
    preparation,
    pricing,
    reporting,
    scoring,
)
from pricelever.streaming import jobs as streams
from tests.comparison import assert_same_rows
from tests.samples import (
    CURVES,
    KNOWN_ESTIMATES,
    add_parquet_file,
    day_timestamp,
    make_observations,
    curve_points,
    publish,
)

ELASTIC_ESTIMATE = KNOWN_ESTIMATES[0][1:]


def make_curve_observations(curve_name, product="p", **overrides):
    return [
        row | overrides
        for row in make_observations(curve_points({product: CURVES[curve_name]}))
    ]


@pytest.fixture(scope="module")
def release_dir(spark, tmp_path_factory):
    """Publish six elastic products in category 'tv', and one inelastic and one unreliable in ''. Each sells 10 units."""
    rows = [
        {
            "product": f"tv {n}",
            "category": "tv",
            "elasticity": -2.0,
            "ci_low": -3.0,
            "ci_high": ci_high,
            "avg_price": avg_price,
        }
        for n, (ci_high, avg_price) in enumerate([(-1.0, 90.0), *[(-2.0, 900.0)] * 5])
    ]
    rows += [{"product": "lens", "elasticity": -0.5, "ci_low": -0.5, "ci_high": 0.0}]
    rows += [{"product": "odd", "elasticity": 2.0, "reliable": False, "avg_price": 1.0}]
    release_path = tmp_path_factory.mktemp("release")
    publish(spark, release_path, rows)
    return str(release_path)


def test_scenario_report(spark, release_dir):
    report_df = scoring.scenario_report(spark, "", release_dir)
    estimate_values = (-2.0, -3.0, -1.0, 0.5, 90.0, "elastic")
    expected = [
        ("tv 0", -50, -0.5, "discount", *estimate_values, 45.0, 300.0, 100.0),
        ("tv 0", 0, 0.0, "increase", *estimate_values, 90.0, 0.0, 0.0),
        ("tv 0", 20, 0.2, "increase", *estimate_values, 108.0, -30.6, -16.7),
    ]
    assert_same_rows(
        report_df.filter("product = 'tv 0' AND change_points IN (-50, 0, 20)"), expected
    )
    assert report_df.count() == 7 * 15


def test_scenario_uncertainty(spark, release_dir):
    expected = [
        ("tv 0", -2.0, 0.0, 11.1, 23.5, "uncertain"),
        ("lens", -0.5, -10.0, -5.1, -5.1, "loss"),
    ]
    expected += [(f"tv {n}", -2.0, 11.1, 11.1, 23.5, "gain") for n in range(1, 6)]
    assert_same_rows(scoring.scenario_uncertainty(spark, "", release_dir), expected)


def test_summaries_by_category_and_tier(spark, release_dir):
    expected_categories = [
        ("tv", 6, 6, 6, 100.0, -2.0, 100.0),
        ("", 2, 2, 1, 50.0, -0.5, 0.0),
    ]
    assert_same_rows(
        reporting.category_summary(spark, "", release_dir), expected_categories
    )
    elastic_summary = (1, 1, 1, 100.0, -2.0, 100.0)
    expected_tiers = [
        (1, 1.0, 1.0, 1, 1, 0, 0.0, None, 0.0),
        (2, 90.0, 90.0, *elastic_summary),
    ]
    expected_tiers += [
        (3, 100.0, 100.0, 1, 1, 1, 100.0, -0.5, 0.0),
        *[(n, 900.0, 900.0, *elastic_summary) for n in (4, 6, 7, 8, 9)],
    ]
    assert_same_rows(
        reporting.price_tier_summary(spark, "", release_dir), expected_tiers
    )


def test_discount_revenue_impact(spark, release_dir):
    expected_top_discounts = [
        ("tv", n, f"tv {n}", -2.0, 9000.0, 1000.0) for n in range(1, 6)
    ]
    assert_same_rows(
        pricing.top_discounts_by_category(spark, "", release_dir),
        expected_top_discounts,
    )
    discounted_lens_revenue = 1000 * math.sqrt(0.9)
    expected_totals = [
        ("category", "tv", 6, 6, 45_900.0, 51_000.0, 51_000.0),
        ("category", "", 1, 0, 1000.0, discounted_lens_revenue, 1000.0),
        ("total", None, 7, 6, 46_900.0, 51_000 + discounted_lens_revenue, 52_000.0),
    ]
    assert_same_rows(
        pricing.targeted_vs_blanket_discount(spark, "", release_dir), expected_totals
    )


def test_unknown_products(spark, tmp_path):
    requested_products = ["elastic", "Elastic", "short", "short", "unsold", None]
    add_parquet_file(
        tmp_path,
        "whatif_requests",
        [
            (n, product, None, day_timestamp(0))
            for n, product in enumerate(requested_products)
        ]
        * 2,
    )
    planned_products = ["two_prices", "two_prices", "short"]
    add_parquet_file(
        tmp_path,
        "price_plans",
        [
            (n, 1, product, -0.1, day_timestamp(n))
            for n, product in enumerate(planned_products)
        ],
    )
    data_dir = add_parquet_file(
        tmp_path,
        "price_observations",
        make_observations([*curve_points(CURVES), ("unsold", 5, 0)]),
    )
    expected = [("Elastic", 1, 0, "never_observed"), ("unsold", 1, 0, "no_clean_rows")]
    expected += [
        ("short", 2, 1, "too_few_rows"),
        ("two_prices", 0, 2, "too_few_prices"),
    ]
    assert_same_rows(reporting.unknown_products(spark, data_dir), expected)


def test_rejected_observations(spark, tmp_path):
    rows = [
        (None, "x", 0),
        ("p", "$9", 0),
        ("p", -1, "inf"),
        ("p", 0, 0),
        ("p", " 2 ", -3),
        ("p", 1, 1),
    ]
    expected = [
        (0, None, "x", "0", None, 0.0, "missing_product"),
        (1, "p", "$9", "0", None, 0.0, "missing_price"),
        (2, "p", "-1", "inf", -1.0, None, "missing_demand"),
        (3, "p", "0", "0", 0.0, 0.0, "nonpositive_price"),
        (4, "p", " 2 ", "-3", 2.0, -3.0, "nonpositive_demand"),
    ]
    data_dir = add_parquet_file(tmp_path, "price_observations", make_observations(rows))
    assert_same_rows(preparation.rejected_observations(spark, data_dir), expected)


def test_category_elasticity(spark, tmp_path):
    # In units of (ln 2)^2, the two 'tv' products have Sxx = 8 and 32, Sxy = -16 each, and Syy = 32 and 8.
    rows = (
        make_curve_observations("elastic", "a", category="tv")
        + make_curve_observations("inelastic", "b", category="tv")
        + make_curve_observations("flat", "c")
    )
    expected = [
        ("tv", 2, 24, -0.8, math.sqrt(0.36 / 21), 0.64),
        ("", 1, 12, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        modelling.category_elasticity(
            spark, add_parquet_file(tmp_path, "price_observations", rows)
        ),
        expected,
    )


def test_threshold_sensitivity(spark, tmp_path):
    summaries = {
        (6, 3, True): (3, 3, 3, 100.0, -2.0, 66.7),
        (6, 3, False): (3, 3, 2, 100.0, -1.25, 50.0),
        (12, 3, True): (2, 2, 2, 100.0, -6.25, 50.0),
        (12, 3, False): (2, 2, 1, 100.0, -0.5, 0.0),
    }
    expected = [
        (
            min_rows,
            min_prices,
            min_r2,
            min_elasticity,
            *summaries.get(
                (min_rows, min_prices, min_elasticity == -20), (0, 0, 0, 0.0, None, 0.0)
            ),
        )
        for min_rows, min_prices, min_r2, min_elasticity in itertools.product(
            (6, 12, 24), (3, 5, 8), (0.01, 0.05, 0.2), (-20, -10, -5)
        )
    ]
    rows = (
        make_curve_observations("extreme", "a")
        + make_curve_observations("inelastic", "b")
        + make_curve_observations("short", "c")
    )
    assert_same_rows(
        reporting.threshold_sensitivity(
            spark, add_parquet_file(tmp_path, "price_observations", rows)
        ),
        expected,
    )


def test_daily_panel_and_estimates_from_impressions(spark, tmp_path):
    daily_points = list(enumerate(curve_points({"p": CURVES["elastic"]})))
    events = [
        (product, price, day_timestamp(day + 0.5))
        for day, (product, price, demand) in daily_points
        for _ in range(int(demand))
    ]
    events += [
        (None, 1.0, day_timestamp(0)),
        ("p", math.nan, day_timestamp(0)),
        ("p", 0.0, day_timestamp(0)),
        ("p", 1.0, None),
    ]
    impressions = [(impression_id, *row) for impression_id, row in enumerate(events)]
    data_dir = add_parquet_file(tmp_path, "impressions", impressions + impressions[:30])
    assert_same_rows(
        fitting.estimates_from_impressions(spark, data_dir), [("p", *ELASTIC_ESTIMATE)]
    )
    expected = [
        (product, day_timestamp(day).date(), price, int(demand))
        for day, (product, price, demand) in daily_points
    ]
    assert_same_rows(streams.stream_daily_panel(spark, data_dir), expected)


def test_order_line_estimates_use_net_unit_price(spark, tmp_path):
    sales = curve_points(dict.fromkeys((7, 8), CURVES["elastic"]))
    order_lines = [
        (part_key, quantity, 2 * price * quantity, 0.5)
        for part_key, price, quantity in sales
    ]
    add_parquet_file(
        tmp_path,
        "lineitem",
        [*order_lines, (7, 0.0, 5.0, 0.0), (7, 1.0, 5.0, 1.0), (None, 1.0, 5.0, 0.0)],
    )
    expected = [
        ("7", *ELASTIC_ESTIMATE[:7], "BRASS", *ELASTIC_ESTIMATE[8:]),
        ("8", *ELASTIC_ESTIMATE),
    ]
    assert_same_rows(
        fitting.estimates_from_order_lines(
            spark, add_parquet_file(tmp_path, "part", [(7, "BRASS")])
        ),
        expected,
    )


def test_title_variants_are_grouped_by_normalized_title(spark, tmp_path):
    titles = itertools.cycle(["Café TV", " café\xa0\ntv", "CAFÉ  TV"])
    rows = [
        row | {"product": next(titles)} for row in make_curve_observations("elastic")
    ]
    rows += make_curve_observations("short", "cafe tv") + make_curve_observations(
        "flat", " "
    )
    data_dir = add_parquet_file(tmp_path, "price_observations", rows)
    assert_same_rows(
        fitting.title_variant_estimates(spark, data_dir),
        [("café tv", 3, *ELASTIC_ESTIMATE)],
    )


def test_elasticity_by_merchant(spark, tmp_path):
    # All three merchant groups have the same prices, so the pooled slope is the mean of their slopes.
    rows = (
        make_curve_observations("elastic", merchant="a")
        + make_curve_observations("positive", merchant="b")
        + make_curve_observations("extreme", merchant=None)
    )
    expected = [
        ("p", "a", 12, -2.0, -2.0, -2.0, 1.0, True, -4.0),
        ("p", "b", 12, 2.0, 2.0, 2.0, 1.0, False, -4.0),
    ]
    assert_same_rows(
        fitting.elasticity_by_merchant(
            spark, add_parquet_file(tmp_path, "price_observations", rows)
        ),
        expected,
    )


def test_feed_quality_and_price_moves(spark, tmp_path):
    # (price, demand, merchant, observed day, received day)
    observations = [
        (10, 4, "a", 1, 2),
        (10, 5, "a", 2, 2),
        (1, 1, "a", 0.9, 2),
        (2, 1, "a", 2, 2.5),
        (9, 0, "a", 2.2, 2.5),
    ]
    observations += [(8, 10, "a", 4, 3), (7, 1, "b", 3, 3), (7, 1, None, None, 3)]
    rows = [
        (
            obs_id,
            "p",
            None,
            str(price),
            str(demand),
            merchant,
            observed_day and day_timestamp(observed_day),
            day_timestamp(received_day),
        )
        for obs_id, (price, demand, merchant, observed_day, received_day) in enumerate(
            observations
        )
    ]
    data_dir = add_parquet_file(tmp_path, "price_observations", rows)
    jan_3 = date(2024, 1, 3)
    jan_4 = date(2024, 1, 4)
    expected_quality = [(jan_3, "a", 5, 4, 0, 1), (jan_4, "a", 1, 1, 0, 0)]
    expected_quality += [(jan_4, "b", 1, 1, 0, 0), (jan_4, None, 1, 1, 1, 0)]
    assert_same_rows(streams.stream_feed_quality(spark, data_dir), expected_quality)
    assert_same_rows(
        streams.stream_price_moves(spark, data_dir),
        [(5, "p", "a", 10.0, 8.0, 5.0, 10.0, -0.2, 100.0)],
    )
