"""Tests for scalar expressions, using Python's arithmetic and string handling as the reference."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelever import Settings
from pricelever.functions.numbers import percentage, round_half_even
from pricelever.functions.student_t import two_sided_p_value
from pricelever.functions.titles import normalize_title, extract_title_terms
from pricelever.operators.cleaning import coerce_numeric
from tests import brute_force
from tests.samples import make_df

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")
few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_expr(spark, expr, values, data_type="DOUBLE"):
    return [
        row[0]
        for row in make_df(spark, zip(values), f"v {data_type}")
        .selectExpr(expr)
        .collect()
    ]


def assert_parsed_as_numbers(spark, texts):
    parsed = coerce_numeric(
        make_df(spark, [(text, "1") for text in texts], "price STRING, demand STRING")
    )
    numbers = [
        float(text) if text is not None and NUMBER_PATTERN.fullmatch(text) else math.nan
        for text in texts
    ]
    assert [row.price for row in parsed.collect()] == [
        value if math.isfinite(value) else None for value in numbers
    ]


def test_coerce_numeric_accepts_only_plain_finite_numbers(spark):
    valid = ["5", " 9.99 ", "+9.99", "999e-2", "7.", ".5", "-1", "2E0", "007", "1e-999"]
    invalid = [
        "$5",
        "1,000",
        "3d",
        "2f",
        "0x1p4",
        "NaN",
        "inf",
        "1e999",
        "",
        " ",
        ".",
        "1 2",
        "5\n",
        "\t5",
        "４９",
        None,
    ]
    assert_parsed_as_numbers(spark, valid + invalid)


@few_examples
@given(st.lists(st.text("0123456789 .+-eEd\t", max_size=6), min_size=200, max_size=200))
def test_coerce_numeric_matches_reference_regex(spark, texts):
    assert_parsed_as_numbers(spark, texts)


@pytest.mark.parametrize("places", [1, 2, 4])
def test_midpoint_rounding_uses_exact_binary_value(spark, places):
    values = [(step + 0.5) / 10**places for step in range(-3000, 3000)] + [
        2.675,
        0.125,
        1.005,
        1e15 + 0.25,
        1.7e308,
    ]
    assert evaluate_expr(spark, round_half_even("v", places), values) == [
        round(value, places) for value in values
    ]


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=200, max_size=200))
def test_rounding_matches_python_for_arbitrary_doubles(spark, values):
    assert evaluate_expr(spark, round_half_even("v", 4), values) == [
        round(value, 4) for value in values
    ]


def test_rounding_preserves_nulls_and_normalizes_negative_zero(spark):
    assert list(
        map(str, evaluate_expr(spark, round_half_even("v", 4), [-0.00004, -0.0, None]))
    ) == ["0.0", "0.0", "None"]


def test_percentages_round_ties_to_even(spark):
    assert evaluate_expr(
        spark, percentage("v", "2000"), [1, 3, 125, 2000], "BIGINT"
    ) == [0.0, 0.2, 6.2, 100.0]
    assert evaluate_expr(spark, percentage("0", "v"), [0], "BIGINT") == [0.0]


@pytest.mark.parametrize("degrees", [1, 10, 300, 2_000_000])
def test_p_value_matches_integrated_t_density(spark, degrees):
    values = [0.0, 0.01, -1.0, 2.228, 5.0]
    expected = [brute_force.t_tail(value, degrees) for value in values]
    assert evaluate_expr(
        spark, two_sided_p_value("v", str(degrees)), values
    ) == pytest.approx(expected, rel=1e-6)


def test_critical_values():
    assert Settings().critical_value == pytest.approx(1.960201239890626, rel=1e-14)
    assert brute_force.t_tail(
        Settings(confidence=0.8).critical_value, 10_000
    ) == pytest.approx(0.2)


@pytest.mark.parametrize(
    "change",
    [{"min_rows": 0}, {"confidence": 1.0}, {"min_slope": 1.0}, {"step_points": 7}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)


def test_normalize_title_changes_only_case_whitespace_and_unicode_form(spark):
    titles = [
        " Cre\u0300me\u00a0\n LENS\u2003",
        "crème lens",
        "creme lens",
        "İ-1\x1f",
        "\u3000",
    ]
    keys = [
        row[0]
        for row in make_df(spark, zip(titles), "v STRING")
        .select(normalize_title("v"))
        .collect()
    ]
    assert keys == ["crème lens", "crème lens", "creme lens", "i\u0307-1\x1f", ""]


def test_title_terms_are_unigrams_and_bigrams(spark):
    terms = evaluate_expr(
        spark, extract_title_terms("v"), ['"Rugged" Lens, Crème', "★"], "STRING"
    )
    assert terms == [["rugged", "lens", "crème", "rugged lens", "lens crème"], []]
