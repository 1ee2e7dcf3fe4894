"""Tests for competitor price gaps, the advice backtest and duplicate listing detection on synthetic data."""

import itertools
import random
from datetime import date

import pytest

from pricelever import Settings
from pricelever.operators.linkage import find_connected_components
from pricelever.plans import diagnostics, pricing
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.samples import CURVES, add_parquet_file, day_timestamp, make_df, curve_points


def write_panel(data_dir, rows):
    """Write (product, merchant, day, price, demand) rows, using the day for both event and arrival time."""
    raw_rows = [
        (
            obs_id,
            product,
            None,
            str(price),
            str(demand),
            merchant,
            None if day is None else day_timestamp(day),
            day_timestamp(day or 0),
        )
        for obs_id, (product, merchant, day, price, demand) in enumerate(rows)
    ]
    return add_parquet_file(data_dir, "price_observations", raw_rows)


def test_price_gaps_use_latest_price_per_competitor(spark, tmp_path):
    quotes = [
        ("a", 0.5, 10),
        ("a", 0.2, 1),
        ("b", 0, 99),
        ("b", 0, 10),
        ("c", 1, 8),
        ("c", 2, 20),
        ("b", 30, 15),
    ]
    quotes += [("b", 31, 25), ("a", 70, 5), (None, 0, 1), ("d", None, 1)]
    extremes = [("q", "a", 0, 1e300, 1), ("q", "b", 0, 1e-300, 1)]
    data_dir = write_panel(tmp_path, [("p", *quote, 1) for quote in quotes] + extremes)
    expected = [
        ("p", "a", date(2024, 1, 1), 10.0, 1, 0, 10.0, "b", 0.0),
        ("p", "b", date(2024, 1, 1), 10.0, 1, 0, 10.0, "a", 0.0),
        ("p", "c", date(2024, 1, 2), 8.0, 2, 0, 10.0, "a", -20.0),
        ("p", "c", date(2024, 1, 3), 20.0, 2, 2, 10.0, "a", 100.0),
        ("p", "b", date(2024, 1, 31), 15.0, 2, 1, 10.0, "a", 50.0),
        ("p", "b", date(2024, 2, 1), 25.0, 1, 1, 20.0, "c", 25.0),
        ("p", "a", date(2024, 3, 11), 5.0, 0, 0, None, None, None),
        ("q", "a", date(2024, 1, 1), 1e300, 1, 1, 1e-300, "b", None),
        ("q", "b", date(2024, 1, 1), 1e-300, 1, 0, 1e300, "a", -100.0),
    ]
    assert_same_rows(pricing.competitor_price_gaps(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_price_gaps_for_product_with_many_merchants(spark, tmp_path):
    rng = random.Random(40)
    rows = [
        ("p", str(rng.randrange(150)), rng.randrange(0, 90, 9), rng.randint(1, 9), 1)
        for _ in range(500)
    ]
    data_dir = write_panel(tmp_path, rows)
    assert_matches_statement(
        pricing.competitor_price_gaps(spark, data_dir),
        "competitor_price_gaps",
        data_dir,
    )


def test_unskewed_quotes_are_ranked_with_one_shuffle(spark, tmp_path, capsys):
    randrange = random.Random(43).randrange
    rows = [
        (f"p{randrange(6)}", str(randrange(9)), randrange(200), 1 + randrange(5), 1)
        for _ in range(500)
    ]
    data_dir = write_panel(tmp_path, rows)
    result = pricing.competitor_price_gaps(spark, data_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert_matches_statement(result, "competitor_price_gaps", data_dir)


def test_backtest_uses_snapshot_preceding_both_observations(spark, tmp_path):
    january = [
        ("p", None, 5, price, demand)
        for _, price, demand in curve_points({"p": CURVES["elastic"]})
    ]
    included = [
        ("a", 35, 10, 10),
        ("a", 36, 8, 20),
        ("b", 35, 10, 10),
        ("b", 99, 5, 10),
    ]
    included += [("c", 35, 10, 11), ("c", 36, 11, 10)]
    # Price changes that start before the first snapshot, exceed the grid, or start in April with no March arrivals.
    excluded = [("d", 30, 4, 4), ("d", 35, 2, 16), ("e", 35, 10, 1), ("e", 36, 13, 1)]
    excluded += [("f", 95, 10, 1), ("f", 96, 9, 1)]
    data_dir = write_panel(
        tmp_path, january + [("p", *row) for row in included + excluded]
    )
    expected = [
        (
            date(2024, 2, 1),
            True,
            True,
            "discount",
            2,
            1,
            100 * ((1.25 * 2) ** 0.5 - 1),
            100 * ((1.6 * 0.5) ** 0.5 - 1),
        ),
        (date(2024, 2, 1), True, True, "increase", 1, 0, 100 * (1 / 1.1 - 1), 0.0),
    ]
    assert_same_rows(diagnostics.advice_backtest(spark, data_dir), expected)


@pytest.mark.usefixtures("both_paths")
def test_month_with_only_invalid_rows_still_produces_snapshot(spark, tmp_path):
    january = [
        ("p", None, 5, price, demand)
        for _, price, demand in curve_points({"p": CURVES["elastic"]})
    ]
    february = [(None, "a", 40, 1, 1), ("p", "a", 41, "N/A", 1)]
    data_dir = write_panel(
        tmp_path, [*january, *february, ("p", "a", 65, 10, 10), ("p", "a", 66, 8, 20)]
    )
    assert_same_rows(
        diagnostics.advice_backtest(spark, data_dir),
        [(date(2024, 3, 1), True, True, "discount", 1, 1, 25.0, 60.0)],
    )


@pytest.mark.usefixtures("both_paths")
def test_backtest_counts_price_changes_once_with_duplicates_and_custom_threshold(
    spark, tmp_path
):
    curves = {
        "three prices": CURVES["elastic"],
        "four prices": CURVES["elastic"] | {8: [1]},
    }
    rows = [
        (product, None, 5, price, demand)
        for product, price, demand in curve_points(curves)
    ]
    rows += [
        (product, "a", *row)
        for product in (*curves, None)
        for row in ((35, 10, 10), (36, 8, 20))
    ]
    for _ in range(2):
        data_dir = write_panel(tmp_path, rows)
    result = diagnostics.advice_backtest(spark, data_dir, Settings(min_prices=4))
    assert_same_rows(
        result, [(date(2024, 2, 1), True, True, "discount", 1, 1, 25.0, 60.0)]
    )


@pytest.mark.usefixtures("both_paths")
def test_backtest_is_consistent_for_small_and_hot_products_with_dirty_rows(
    spark, tmp_path
):
    january = [
        (None, None, price, 100 / price**2) for price in (1, 2, 4, 5) for _ in range(3)
    ]
    price_changes = [
        ("a", 35, 10, 10),
        ("a", 36, 8, 20),
        ("a", 36, 8, 20),
        (None, 37, 7, 9),
        ("a", 38, "N/A", 1),
    ]
    rows = [
        (product, *row)
        for product in (None, "", "hot", *"0123456789")
        for row in january + price_changes
    ]
    data_dir = write_panel(tmp_path, rows + [("hot", "a", 40, 8, 20)] * 60)
    expected = [(date(2024, 2, 1), True, True, "discount", 12, 12, 25.0, 60.0)]
    assert_same_rows(diagnostics.advice_backtest(spark, data_dir), expected)


def write_listings(data_dir, readings):
    """Write observations from a mapping of product to reading IDs, where each ID determines the day and price."""
    return write_panel(
        data_dir,
        [
            (product, "shop", n, 1 + n % 5, 1)
            for product, ids in readings.items()
            for n in ids
        ],
    )


def test_listings_with_80_percent_overlap_are_grouped_transitively(spark, tmp_path):
    readings = {
        "a": range(16),
        "b": range(20),
        "c": [*range(25), 0, 0],
        "just apart": range(32),
        "twin 1": range(100, 112),
        "twin 2": range(100, 112),
        "cousin 1": [*range(200, 216), *range(300, 303)],
        "cousin 2": [*range(200, 216), *range(310, 313)],
    }
    write_listings(tmp_path, readings)
    data_dir = write_panel(
        tmp_path, [("undated", "shop", None, 1 + i % 3, 1) for i in range(12)]
    )
    expected = [
        ("a", 16, 3, "c"),
        ("b", 20, 3, "c"),
        ("c", 25, 3, "c"),
        ("just apart", 32, 1, "just apart"),
    ]
    expected += [
        ("twin 1", 12, 2, "twin 1"),
        ("twin 2", 12, 2, "twin 1"),
        ("undated", 0, 1, "undated"),
    ]
    expected += [("cousin 1", 19, 1, "cousin 1"), ("cousin 2", 19, 1, "cousin 2")]
    assert_same_rows(diagnostics.duplicate_listings(spark, data_dir), expected)


@pytest.mark.usefixtures("both_paths")
def test_listing_groups_ignore_duplicate_rows_and_null_or_unfitted_products(
    spark, tmp_path
):
    readings = {
        "": range(20),
        "7": range(21),
        None: range(20),
        "unfitted": range(5),
        "replayed": [*range(20)] * 9,
    }
    readings |= {f"other {n}": range(100 * n, 100 * n + 6) for n in range(1, 9)}
    for _ in range(2):
        write_listings(tmp_path, readings)
    data_dir = write_panel(
        tmp_path,
        [
            ("7", None, None, 1, 1),
            ("other 1", None, 100, 1, 2),
            ("other 1", "a", 100, "1.0", 1),
        ],
    )
    expected = [
        ("", 20, 3, "7"),
        ("7", 21, 3, "7"),
        ("replayed", 20, 3, "7"),
        ("other 1", 7, 1, "other 1"),
    ]
    expected += [(f"other {n}", 6, 1, f"other {n}") for n in range(2, 9)]
    assert_same_rows(diagnostics.duplicate_listings(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_all_duplicates_when_many_listings_share_readings(spark, tmp_path):
    rng = random.Random(41)
    readings = {
        f"variant {n}": rng.sample(range(24), rng.randint(13, 19)) for n in range(90)
    }
    readings |= {
        f"copy {n}": [*range(100, 140), 200 + n, 300 + n % 2] for n in range(30)
    }
    data_dir = write_listings(tmp_path, readings)
    result = diagnostics.duplicate_listings(spark, data_dir)
    assert_matches_statement(result, "duplicate_listings", data_dir)
    assert len({row.group_size for row in result.collect()}) > 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reading_shared_by_all_listings_counts_once_toward_overlap(spark, tmp_path):
    # Each pair shares 12 of 15 readings and would fall below the similarity threshold without reading 0.
    pair_ids = range(1, 13)
    readings = {f"short {n}": [0, 0, *range(20 * n, 20 * n + 11)] for n in pair_ids}
    readings |= {f"long {n}": [0, *range(20 * n, 20 * n + 14)] for n in pair_ids}
    data_dir = write_listings(tmp_path, readings | {None: range(12)})
    expected = [
        (f"{kind} {n}", size, 2, f"long {n}")
        for kind, size in (("short", 12), ("long", 15))
        for n in pair_ids
    ]
    assert_same_rows(diagnostics.duplicate_listings(spark, data_dir), expected)


def test_connected_components_assign_one_root_per_long_chain(spark):
    shuffled = random.Random(42).sample(range(100, 140), 40)
    edges = [
        (max(pair), min(pair))
        for chain in (range(40), shuffled)
        for pair in itertools.pairwise(chain)
    ]
    expected = [(root + offset, root) for root in (0, 100) for offset in range(1, 40)]
    assert_same_rows(
        find_connected_components(
            make_df(spark, edges, "member BIGINT, leader BIGINT")
        ),
        expected,
    )
