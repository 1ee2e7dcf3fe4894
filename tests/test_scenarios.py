"""Tests for scenario scoring, rankings and price optimization against known results."""

import itertools
import math
import random

import numpy as np
import pytest

from pricelever.operators import (
    catalogue,
    discounts,
    family_pricing,
    margins,
    price_plans,
    scenarios,
)
from pricelever.plans import pricing
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import add_parquet_file, day_timestamp, estimates, make_df

# (elasticity, price change, new price, demand change, revenue change) for a base price of 100.
EXPECTED_OUTCOMES = [
    (-2.0, -0.1, 90.0, 23.5, 11.1),
    (-2.0, 0.2, 120.0, -30.6, -16.7),
    (-2.0, -0.5, 50.0, 300.0, 100.0),
    (-2.0, 0.0, 100.0, 0.0, 0.0),
    (-1.0, -0.1, 90.0, 11.1, 0.0),
    (-0.5, -0.1, 90.0, 5.4, -5.1),
    (-0.5, -1.0, 0.0, 99900.0, -99.9),
    (-0.5, -1.5, 0.0, 99900.0, -99.9),
    (2.0, -0.1, 90.0, -19.0, -27.1),
    (-80.0, -1.0, None, None, None),
    (-2.0, None, None, None, None),
    (-2.0, math.nan, None, None, None),
    (-2.0, -math.inf, None, None, None),
]


def test_scoring_matches_expected_outcomes(spark):
    estimates_df = estimates(
        spark,
        [
            {"product": str(elasticity), "elasticity": elasticity}
            for elasticity in {row[0] for row in EXPECTED_OUTCOMES}
        ],
    )
    requests = [(str(row[0]), row[1]) for row in EXPECTED_OUTCOMES] + [
        ("unknown", -0.1),
        (None, -0.1),
    ]
    requests_df = make_df(spark, requests, "product STRING, price_change_pct DOUBLE")
    scored_df = scenarios.score(requests_df, estimates_df)
    assert_same_rows(
        scored_df.select("elasticity", "price_change_pct", *scenarios.OUTCOME_COLUMNS),
        EXPECTED_OUTCOMES,
    )
    assert_same_rows(
        scenarios.get_unmatched_requests(requests_df, estimates_df), requests[-2:]
    )


def test_revenue_curve_is_evenly_spaced_and_flat_at_unit_elasticity(spark):
    curve = (
        scenarios.compute_revenue_curves(
            estimates(spark, [{"product": "p", "elasticity": -1.0}])
        )
        .orderBy("step")
        .collect()
    )
    assert [row.price_change_pct for row in curve] == list(np.linspace(-0.5, 0.2, 60))
    assert {str(row.revenue_change_pct) for row in curve} == {"0.0"}


def test_both_rankings_break_ties_by_product_ascending(spark):
    ranked_df = catalogue.rank_extreme_elasticities(
        estimates(spark, [{"product": name, "elasticity": -2.0} for name in "fedcba"])
    )
    product_order = "".join(
        row.product for row in ranked_df.orderBy("list_name", "rank").collect()
    )
    assert product_order == "bcdef" + "abcde"


def test_invalid_latest_revision_does_not_fall_back_to_earlier_revision(spark):
    plan_lines = [
        (1, 7, "p", -0.1, day_timestamp(1)),
        (2, 7, "p", math.nan, day_timestamp(2)),
        (3, 7, "p", -0.2, day_timestamp(0)),
    ]
    estimates_df = estimates(spark, [{"product": "p", "elasticity": -2.0}])
    totals_df = price_plans.compute_revenue_totals(
        make_df(spark, plan_lines, "price_plans"), estimates_df
    )
    assert_same_rows(totals_df, [(7, 1, 0, 0.0, 0.0, None)])


def test_break_even_discount_leaves_margin_unchanged(spark):
    cases = list(
        itertools.product(
            [-0.5, -1.0, -2.0, -2.0001, -3.7, -10.0], [0.01, 50.0, 80.0, 99.99, 100.0]
        )
    )
    estimates_df = estimates(
        spark, [{"product": str(case), "elasticity": case[0]} for case in cases]
    )
    costs = [
        (cost_id, str(case), day_timestamp(0), case[1])
        for cost_id, case in enumerate(cases)
    ]
    invalid_cost_updates = [(99, str(cases[0]), day_timestamp(1), math.nan)]
    rows = margins.compute_break_even_discounts(
        estimates_df, make_df(spark, costs + invalid_cost_updates, "unit_costs")
    ).collect()
    assert len(rows) == sum(cost < 100 for _, cost in cases)
    for _, elasticity, price, cost, discount in rows:
        discount_grid = np.linspace(0, 1 - cost / price, 200_001)
        breaks_even = (price * (1 - discount_grid) - cost) * (
            1 - discount_grid
        ) ** elasticity >= price - cost
        assert discount == pytest.approx(discount_grid[breaks_even].max(), abs=1e-5)


@pytest.mark.usefixtures("both_paths")
def test_allocation_stays_within_budget_and_matches_or_beats_greedy(spark, medium_dir):
    estimates_pdf = brute_force.run_statement(
        medium_dir, "reliable_estimates"
    ).set_index("product")
    plan_pdf = (
        pricing.discount_budget_allocation(spark, medium_dir)
        .toPandas()
        .set_index("product")
        .loc[estimates_pdf.index]
    )
    budget = 0.05 * plan_pdf["base_revenue"].sum()
    discount = plan_pdf["discount_points"] / 100
    assert np.allclose(
        plan_pdf["base_revenue"],
        estimates_pdf["avg_price"] * estimates_pdf["avg_demand"],
    )
    assert np.allclose(
        plan_pdf["spend"],
        plan_pdf["base_revenue"]
        * discount
        * (1 - discount) ** estimates_pdf["elasticity"],
    )
    assert np.allclose(
        plan_pdf["gain"],
        plan_pdf["base_revenue"]
        * ((1 - discount) ** (1 + estimates_pdf["elasticity"]) - 1),
    )
    assert 0.99 * budget <= plan_pdf["spend"].sum() <= budget
    assert (
        plan_pdf["gain"].sum() >= brute_force.greedy_gain(estimates_pdf, budget) - 1e-6
    )
    assert not discount[estimates_pdf["elasticity"] >= -1].any()


def test_allocation_skips_over_budget_step_and_funds_other_products(spark):
    rows = [
        {"product": "giant", "elasticity": -9.0, "avg_demand": 1e4},
        {"product": "small", "elasticity": -2.0},
    ]
    plan_df = discounts.allocate_budget(estimates(spark, rows), 0.05)
    assert_same_rows(
        plan_df.select("product", "discount_points"), [("giant", 0), ("small", 50)]
    )


def test_allocation_continues_until_no_step_fits_remaining_budget(spark):
    rows = [
        {"product": f"{n:02}", "elasticity": -9 + n / 2, "avg_demand": 1e7 / 3**n}
        for n in range(14)
    ]
    plan_pdf = (
        discounts.allocate_budget(estimates(spark, rows), 0.05)
        .toPandas()
        .sort_values("product")
    )
    next_discount = plan_pdf["discount_points"] / 100 + 0.05
    elasticities = np.array([row["elasticity"] for row in rows])
    marginal_spend = (
        plan_pdf["base_revenue"] * next_discount * (1 - next_discount) ** elasticities
        - plan_pdf["spend"]
    )[plan_pdf["discount_points"] < 50]
    assert (
        0
        <= 0.05 * plan_pdf["base_revenue"].sum() - plan_pdf["spend"].sum()
        < marginal_spend.min()
    )


def test_products_without_revenue_get_no_discount(spark):
    estimates_df = estimates(
        spark, [{"product": "free", "elasticity": -3.0, "avg_price": 0.0}]
    )
    assert_same_rows(
        discounts.allocate_budget(estimates_df, 0.05), [("free", 0.0, 0, 0.0, 0.0)]
    )


def family_margins(family_pdf, price_ratios):
    """Return the margin of each product in `family_pdf` for each row of `price_ratios`."""
    price, cost, demand, elasticity, spillover = (
        family_pdf[column].to_numpy()
        for column in (
            "avg_price",
            "unit_cost",
            "avg_demand",
            "elasticity",
            "spillover",
        )
    )
    cross_price_ratios = price_ratios.prod(axis=-1, keepdims=True) / price_ratios
    return (
        (price * price_ratios - cost)
        * demand
        * price_ratios**elasticity
        * cross_price_ratios**spillover
    )


def random_families(sizes):
    rng = random.Random(4)
    for group, size in enumerate(sizes):
        elasticities = [rng.uniform(-6, -0.5) for _ in range(size)]
        spillover = rng.uniform(0, -max(elasticities)) / (size - 1) if size > 1 else 0.0
        for member, elasticity in enumerate(elasticities):
            price = rng.uniform(20, 200)
            yield f"{group}/{member}", str(group), price, price * rng.uniform(
                0.3, 0.95
            ), 10.0, elasticity, spillover


def optimize_family_prices(spark, rows):
    measures_ddl = "avg_price DOUBLE, unit_cost DOUBLE, avg_demand DOUBLE, elasticity DOUBLE, spillover DOUBLE"
    products_df = make_df(spark, rows, f"product STRING, group STRING, {measures_ddl}")
    return family_pricing.optimize_group_prices(products_df).toPandas()


def test_family_prices_match_exhaustive_search(spark):
    unprofitable_rows = [(name, "loss", 10.0, 30.0, 5.0, -2.0, 0.5) for name in "ab"]
    plans_pdf = optimize_family_prices(
        spark, [*random_families([1, 2, 3, 4] * 40), *unprofitable_rows]
    )
    for _, family_pdf in plans_pdf.groupby("group"):
        ratio_grid = (
            1
            + np.array(
                list(itertools.product(range(-50, 25, 5), repeat=len(family_pdf)))
            )
            / 100
        )
        assert np.allclose(
            family_pdf["new_margin"],
            family_margins(
                family_pdf, 1 + family_pdf["change_points"].to_numpy() / 100
            ),
        )
        assert family_pdf["new_margin"].sum() == pytest.approx(
            family_margins(family_pdf, ratio_grid).sum(axis=1).max()
        )
        assert (
            family_pdf["new_margin"].sum()
            >= family_pdf["standalone_margin"].sum() - 1e-9
        )
    assert plans_pdf["new_margin"].sum() > 1.02 * plans_pdf["standalone_margin"].sum()


def test_family_optimization_terminates_when_margins_overflow(spark):
    rows = [("vast", "0", 1e308, 1.0, 1e308, -2.0, 0.0), *random_families([20])]
    assert len(optimize_family_prices(spark, rows)) == 21


def best_family_margin(family_pdf):
    """Return the exact optimal margin by dynamic programming over the Pareto frontier of margin and price level."""
    price_ratios = 1 + np.arange(-50, 25, 5) / 100
    spillover = family_pdf["spillover"].iloc[0]
    best_margin = -math.inf
    for direction in (1, -1):
        margin_totals = np.zeros(1)
        log_price_levels = np.zeros(1)
        for member in family_pdf.itertuples():
            standalone_margins = (
                (member.avg_price * price_ratios - member.unit_cost)
                * member.avg_demand
                * price_ratios**member.elasticity
            )
            margin_totals = np.add.outer(
                margin_totals, standalone_margins / price_ratios**spillover
            ).ravel()
            log_price_levels = np.add.outer(
                log_price_levels, np.log(price_ratios)
            ).ravel()
            order = np.lexsort((-margin_totals, -direction * log_price_levels))
            pareto_indices = order[
                np.diff(np.maximum.accumulate(margin_totals[order]), prepend=-np.inf)
                > 0
            ]
            margin_totals = margin_totals[pareto_indices]
            log_price_levels = log_price_levels[pareto_indices]
        best_margin = max(
            best_margin, (np.exp(spillover * log_price_levels) * margin_totals).max()
        )
        if best_margin > 0:
            break
    return best_margin


@pytest.mark.usefixtures("both_paths")
def test_family_optimization_reaches_exact_optimum_across_sizes(spark):
    rows = list(random_families([60, 45, 41, 40, 3]))
    unprofitable_rows = [
        (f"dear {row[0]}", "loss", row[2], 2 * row[2], *row[4:])
        for row in rows
        if row[1] == "4"
    ]
    for _, family_pdf in optimize_family_prices(
        spark, rows + unprofitable_rows
    ).groupby("group"):
        assert family_pdf["new_margin"].sum() == pytest.approx(
            best_family_margin(family_pdf), rel=family_pricing.TOLERANCE
        )


def test_family_job_recovers_known_cross_elasticity(spark, tmp_path):
    # Synthetic three-product families: a product's demand rises by 0.8% when both other prices rise by 1%.
    rng, rows = np.random.default_rng(9), []
    for family_id, month in itertools.product(range(10), range(24)):
        x = rng.normal(0, 0.1, 3)
        y = 4 - 2.5 * x + 0.8 * (x.sum() - x) / 2 + rng.normal(0, 0.02, 3)
        for member, timestamp in enumerate([day_timestamp(15 + 30.4 * month)] * 3):
            measures = str(100 * np.exp(x[member])), str(np.exp(y[member]))
            rows.append(
                (
                    len(rows),
                    str(3 * family_id + member),
                    None,
                    *measures,
                    None,
                    timestamp,
                    timestamp,
                )
            )
    add_parquet_file(
        tmp_path, "product_catalog", [(str(i), None, i // 3, None) for i in range(30)]
    )
    add_parquet_file(
        tmp_path, "unit_costs", [(i, str(i), day_timestamp(0), 50.0) for i in range(30)]
    )
    plans_pdf = pricing.family_price_optimization(
        spark, add_parquet_file(tmp_path, "price_observations", rows)
    ).toPandas()
    assert len(plans_pdf) == 30 and np.allclose(
        plans_pdf["cross_elasticity"], 0.8, atol=0.15
    )
    assert (plans_pdf["change_points"] > plans_pdf["standalone_points"]).all()


def test_family_job_covers_all_products_with_costs_and_never_reduces_margin(
    spark, medium_dir
):
    plans_pdf = pricing.family_price_optimization(spark, medium_dir).toPandas()
    standalone_pdf = brute_force.run_statement(medium_dir, "margin_best_prices")
    assert_same_rows(
        plans_pdf[["product", "standalone_points"]].values,
        standalone_pdf[["product", "change_points"]].values,
    )
    totals_pdf = plans_pdf.groupby(plans_pdf["family_id"].fillna(-1))[
        ["base_margin", "standalone_margin", "new_margin"]
    ].sum()
    assert (totals_pdf["new_margin"] >= totals_pdf.max(axis=1) - 1e-6).all()
    assert (plans_pdf["change_points"] > plans_pdf["standalone_points"]).any()
