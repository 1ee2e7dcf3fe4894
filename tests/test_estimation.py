"""Tests for elasticity estimation: known results, boundary cases and invariants."""

import random
from decimal import Decimal

import numpy as np
import pytest

from pricelever import Columns, Settings
from pricelever.functions.formulas import add_derived_columns
from pricelever.operators import catalogue, qualification, tallies
from pricelever.operators.cleaning import standardize_columns
from pricelever.operators.estimation import (
    fit_all_slopes,
    estimate,
    fit_rows,
    fit_partial_stats,
    with_quality_flags,
)
from pricelever.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.samples import CURVES, KNOWN_ESTIMATES, POINT_SCHEMA, make_df, curve_points


def power_curve(slope):
    return {price: [1000 * price**slope] * 4 for price in (1, 2, 4)}


def test_estimates_match_known_curves(spark):
    estimates = estimate(make_df(spark, curve_points(CURVES), POINT_SCHEMA))
    assert_same_rows(estimates, KNOWN_ESTIMATES)
    assert_same_rows(catalogue.summarize(estimates), [(8, 6, 3, 75.0, -1.4054, 66.7)])


@pytest.mark.parametrize(
    "folder, summary",
    [
        ("small_dir", (183, 171, 90, 66.1, -4.7761, 88.9)),
        ("large_dir", (18_541, 17_264, 9_310, 68.5, -4.9032, 91.6)),
    ],
)
def test_catalogue_summary_on_synthetic_curves(spark, request, folder, summary):
    # Synthetic demand. Depending on its key, a part has few rows, two prices, constant demand or one of 37 slopes.
    line_items, parts = (
        spark.read.parquet(table_path(request.getfixturevalue(folder), t))
        for t in ("lineitem", "part")
    )
    sales = line_items.join(parts, line_items.l_partkey == parts.p_partkey).filter(
        "l_partkey % 17 != 0 OR l_linenumber <= 3"
    )
    synthetic_df = add_derived_columns(
        sales,
        product="l_partkey",
        cut="floor(l_discount * 100 + 0.5) % if(product % 19 = 0, 2, 11)",
        price="floor(p_retailprice + 0.5) * (100 - cut) / 100",
        demand="if(product % 23 = 0, 7, 190 + (product % 37 - 10) * (cut - 5) + bigint(l_quantity) % 21)",
    )
    assert_same_rows(catalogue.summarize(estimate(synthetic_df)), [summary])


def test_supports_custom_column_names_and_types(spark):
    rows = [
        (product, f" {price} ", int(demand), "unrelated", 0)
        for product, price, demand in curve_points(CURVES)
    ]
    raw_df = make_df(spark, rows, "a STRING, b STRING, c BIGINT, d STRING, e BIGINT")
    raw_df = raw_df.toDF("Item", "net.price", "units sold", "price", "x")
    columns = Columns(product="Item", price="net.price", demand="units sold")
    assert_same_rows(estimate(standardize_columns(raw_df, columns)), KNOWN_ESTIMATES)
    with pytest.raises(ValueError, match="lack the columns"):
        standardize_columns(raw_df)


def test_dropped_rows_do_not_count_towards_thresholds(spark):
    invalid_pairs = [
        (1.0, 0.0),
        (float("nan"), 1.0),
        (float("inf"), 1.0),
        (-1.0, 1.0),
        (None, 1.0),
    ]
    rows = curve_points({name: CURVES[name] for name in ("short", "elastic")}) + [
        ("short", *pair) for pair in invalid_pairs
    ]
    panel = qualification.prepare_panel(
        make_df(spark, rows + [(None, 1.0, 1.0)], POINT_SCHEMA)
    )
    assert (panel.qualifying_products, panel.qualifying_rows, panel.clean.count()) == (
        1,
        12,
        23,
    )
    assert_same_rows(
        qualification.prepare_panel(panel.qualifying).qualifying,
        curve_points({"elastic": CURVES["elastic"]}),
    )


def test_single_price_product_is_never_fitted(spark):
    df = make_df(
        spark,
        curve_points({"one": {5: list(range(1, 13))}, "two": CURVES["two_prices"]}),
        POINT_SCHEMA,
    )
    assert [row.product for row in estimate(df, Settings(min_prices=1)).collect()] == [
        "two"
    ]


def test_two_points_give_exact_fit(spark):
    df = make_df(
        spark, [("p", 1.0, 9.0), ("p", 3.0, 1.0), ("q", 2.0, 2.0)], POINT_SCHEMA
    )
    assert_same_rows(fit_all_slopes(df), [("p", 2, -2.0, 0.0, 1.0)])


def test_flags_are_computed_before_rounding(spark):
    df = make_df(
        spark,
        curve_points({"a": power_curve(-1.00004), "b": power_curve(-0.00004)}),
        POINT_SCHEMA,
    )
    estimates = estimate(df)
    assert_same_rows(
        estimates.select("product", "elasticity", "elastic"),
        [("a", -1.0, True), ("b", 0.0, False)],
    )
    assert catalogue.summarize(estimates).first().pct_negative_sign == 50.0


def test_flag_boundaries(spark):
    cases = [
        (-10.0, 0.05, True, True, True),
        (-0.05, 0.05, True, False, True),
        (-1.0, 0.04996, False, False, False),
        (-10.00001, 1.0, True, True, False),
        (-0.04999, 1.0, True, False, False),
    ]
    assert_same_rows(
        with_quality_flags(
            make_df(
                spark, [case[:2] for case in cases], "slope DOUBLE, exact_r2 DOUBLE"
            )
        ),
        cases,
    )


def test_most_frequent_category_ignores_nulls_and_breaks_ties_by_code_point(spark):
    labels = {
        "tied": ["b", "a", "Z"] + [None] * 9,
        "clear": ["z"] * 7 + ["a"] * 5,
        "none": [None] * 12,
    }
    rows = [
        (*point, label)
        for product, categories in labels.items()
        for point, label in zip(
            curve_points({product: CURVES["elastic"]}), categories, strict=True
        )
    ]
    estimates = estimate(make_df(spark, rows, f"{POINT_SCHEMA}, category STRING"))
    assert_same_rows(
        estimates.select("product", "category"),
        [("tied", "Z"), ("clear", "z"), ("none", "")],
    )


@pytest.mark.parametrize("min_prices", [2, 3, 5])
def test_distinct_price_threshold_is_exact(spark, min_prices):
    rng = random.Random(1)
    settings = Settings(min_rows=1, min_prices=min_prices)
    prices = {
        str(key): rng.sample(range(1, 10**6), rng.choice([1, 2, 3, 3, 3, 4, 5, 6]))
        for key in range(6000)
    }
    rows = [
        (key, price / 100, 1.0, rng.randrange(3))
        for key, values in prices.items()
        for price in values * 2
    ]
    panel = make_df(spark, rows, f"{POINT_SCHEMA}, part BIGINT")
    direct_stats = tallies.compute_statistics(panel, ["product"], settings)
    merged_stats = tallies.merge_partial_stats(
        tallies.compute_partial_stats(panel, ["product", "part"], settings),
        ["product"],
        settings,
    )
    for stats in (direct_stats, merged_stats):
        expected = [(key, len(values) >= min_prices) for key, values in prices.items()]
        assert_same_rows(stats.select("product", "qualifies"), expected)


def test_bit_masks_distinguish_all_bit_positions():
    assert (
        len({tuple(mask >> bit & 1 for mask in tallies.BIT_MASKS) for bit in range(64)})
        == 64
    )


def test_means_use_exact_decimal_sums(spark):
    rng = random.Random(2)
    prices = {
        f"{places} {i}": [
            rng.randrange(1, 10 ** (places + 3)) / 10**places for _ in range(12)
        ]
        for places in (0, 2, 3, 6, 11)
        for i in range(300)
    }
    df = make_df(
        spark,
        [(key, price, price) for key, values in prices.items() for price in values],
        POINT_SCHEMA,
    )
    means = {
        key: float(sum(Decimal(repr(price)) for price in values)) / 12
        for key, values in prices.items()
    }
    fits = (
        fit_rows(df.repartition(5))
        .select("product", "mean_price", "avg_demand")
        .collect()
    )
    assert sorted(fits) == sorted(
        (key, mean, round(mean, 2)) for key, mean in means.items()
    )


@pytest.mark.parametrize("price_scale, demand_scale", [(1e-200, 1e200), (3e15, 1e-3)])
def test_fit_is_invariant_to_price_and_demand_scale(spark, price_scale, demand_scale):
    rows = [
        (product, price * price_scale, demand * demand_scale)
        for product, price, demand in curve_points(CURVES)
    ]
    fits = fit_rows(make_df(spark, rows[::-1], POINT_SCHEMA).repartition(7))
    assert_same_rows(
        fits.select("product", "elasticity", "r2"),
        [(row[0], row[1], row[4]) for row in KNOWN_ESTIMATES],
    )
    assert fits.filter(
        "product = 'inelastic'"
    ).first().mean_price / price_scale == pytest.approx(7)


def test_merged_partial_stats_stay_accurate_when_prices_differ_by_cents(spark):
    rng = np.random.default_rng(3)
    prices = 19_999.99 + rng.integers(3, size=600) / 100
    demands = rng.integers(1, 90, size=600) * 1.0
    df = make_df(
        spark,
        [("p", *pair) for pair in zip(prices, demands, strict=True)],
        POINT_SCHEMA,
    )
    partial_stats = tallies.compute_partial_stats(
        add_derived_columns(df, part="pmod(hash(demand), 40)"),
        ["product", "part"],
        Settings(),
    )
    expected = np.polyfit(np.log(prices) - np.log(prices).mean(), np.log(demands), 1)[0]
    assert fit_partial_stats(partial_stats).first().slope == pytest.approx(
        expected, rel=1e-7
    )
