"""Tests for publishing, loading and validating a release through the Python API and the CLI."""

import csv
import hashlib
import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricelever import Settings, cli
from pricelever.operators import cards
from pricelever.operators.estimation import PRICE_RANGE_FIELDS
from pricelever.plans import fitting, scoring
from pricelever.sources.release import (
    ReleaseStore,
    UnsupportedVersionError,
    UnusableReleaseError,
    read_card_files,
)
from pricelever.sources.tables import read_output
from tests.comparison import assert_same_rows
from tests.samples import (
    CURVES,
    KNOWN_ESTIMATES,
    add_parquet_file,
    day_timestamp,
    make_df,
    make_observations,
    curve_points,
    publish,
)


@pytest.fixture
def extract(tmp_path):
    path = tmp_path / "extract.csv"
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [
                ("product", "price", "demand"),
                *curve_points(CURVES),
                ("elastic", "N/A", 1),
            ]
        )
    return path


def read_stored_model_card(release_dir):
    return json.loads(
        "".join(
            path.read_text()
            for path in max(release_dir.glob("*/model_card")).glob("*.json")
        )
    )


def tamper_with_table(spark, release, table_name, **column_exprs):
    path = f"{release.folder}/{table_name}"
    modified_df = spark.read.parquet(path).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    spark.createDataFrame(modified_df.collect(), modified_df.schema).write.parquet(
        path, mode="overwrite"
    )


def test_fit_publishes_estimates_summary_and_model_card(spark, extract, tmp_path):
    release_dir = tmp_path / "release"
    # Simulate partial output from an interrupted run.
    (release_dir / "00000001.0.fit" / "estimates").mkdir(parents=True)
    (release_dir / "00000001.0.fit" / "estimates" / "part-0.parquet").write_bytes(
        b"half a file"
    )

    assert fitting.fit_extracts(
        spark, str(extract), str(release_dir)
    ) == fitting.FitReport(0, 0, 120, 96, 8, 3)
    assert_same_rows(
        ReleaseStore(spark, str(release_dir)).current().estimates(), KNOWN_ESTIMATES
    )
    card = read_stored_model_card(release_dir)
    assert list(card) == [
        "schema_version",
        "created_at",
        "dataset",
        "data_sha256",
        "problem",
        "summary",
        *cards.RANKING_NAMES,
    ]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", card["created_at"])
    assert card["data_sha256"] == hashlib.sha256(extract.read_bytes()).hexdigest()
    assert (
        card["summary"]
        == ReleaseStore(spark, str(release_dir)).current().summary().first().asDict()
    )
    assert [entry["product"] for entry in card["least_elastic"]] == [
        "elastic",
        "scattered",
        "inelastic",
    ]
    assert card["most_elastic"][1]["ci95"] == [-1.6886, -1.1222]


def test_fit_without_qualifying_products_publishes_empty_release(
    spark, extract, tmp_path
):
    report = fitting.fit_extracts(
        spark, str(extract), str(tmp_path / "release"), Settings(min_rows=13)
    )
    card = read_stored_model_card(tmp_path / "release")
    assert report == fitting.FitReport(0, 0, 120, 0, 0, 0)
    assert card["most_elastic"] == card["least_elastic"] == []
    assert list(card["summary"].values()) == [0, 0, 0, 0.0, None, 0.0]


def test_fit_reports_unreadable_files_and_malformed_rows(
    spark, extract, tmp_path_factory
):
    (extract.parent / "no demand.csv").write_text("product,price\na,1\n")
    (extract.parent / "no bytes.csv").write_text("")
    (extract.parent / "overlong.csv").write_text(
        "product,price,demand\nelastic,1,2,3\nelastic,1,2,3\n"
    )
    report = fitting.fit_extracts(
        spark, str(extract.parent), str(tmp_path_factory.mktemp("release"))
    )
    assert report == fitting.FitReport(2, 2, 120, 96, 8, 3)


def test_rejects_missing_incomplete_and_unsupported_releases(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    (tmp_path / "00000001.0.fit" / "estimates").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        store.current()
    tamper_with_table(
        spark,
        publish(spark, tmp_path, [{"product": "p", "elasticity": -2.0}]),
        "estimates",
        schema_version="'2.0'",
    )
    with pytest.raises(UnsupportedVersionError, match="2.0"):
        store.current()


@pytest.mark.parametrize(
    "table, change, blamed",
    [
        ("summary", {"total_products": "9L"}, "summary"),
        ("estimates", {"n": "99L"}, "card"),
    ],
)
def test_rejects_release_with_inconsistent_artifacts(
    spark, tmp_path, table, change, blamed
):
    tamper_with_table(
        spark,
        publish(spark, tmp_path, [{"product": "p", "elasticity": -2.0}]),
        table,
        **change,
    )
    with pytest.raises(UnusableReleaseError, match=f"{blamed} in"):
        scoring.what_if(spark, str(tmp_path), "p")


def test_rejects_model_card_with_truncated_rankings(spark, tmp_path):
    release = publish(
        spark,
        tmp_path,
        [{"product": name, "elasticity": -len(name)} for name in ("a", "bb", "ccc")],
    )
    provenance = cards.Provenance("sample")
    settings = Settings(ranked_products=1)
    truncated_card_df = cards.assemble(
        release.estimates(), release.summary(), provenance, settings
    )
    truncated_card_df.write.json(
        f"{release.folder}/model_card", mode="overwrite", ignoreNullFields=False
    )
    with pytest.raises(UnusableReleaseError, match="card in"):
        release.check_agreement()
    estimates_df = release.estimates(*PRICE_RANGE_FIELDS)
    ReleaseStore(spark, str(tmp_path)).publish(
        estimates_df, provenance, settings
    ).check_agreement()


def test_quarterly_publish_resumes_after_failure_and_is_idempotent(
    spark, extract, tmp_path, monkeypatch
):
    csv_text = extract.read_text()
    release_dir = str(tmp_path / "releases")
    deliveries = [
        (0, csv_text),
        (100, ""),
        (101, "product\n"),
        (200, None),
        (300, csv_text),
    ]
    rows = [
        (file_id, "a.csv", day_timestamp(day), content)
        for file_id, (day, content) in enumerate(deliveries)
    ]
    data_dir = add_parquet_file(tmp_path, "observation_files", rows)
    store = ReleaseStore(spark, release_dir)
    original_assemble = cards.assemble
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            cards,
            "assemble",
            lambda *args: 1 / 0 if store.history() else original_assemble(*args),
        )
        fitting.publish_release(spark, data_dir, release_dir)
    assert_same_rows(store.current().estimates(), KNOWN_ESTIMATES)

    release_log = fitting.publish_release(spark, data_dir, release_dir).collect()
    assert [tuple(row)[:-1] for row in release_log] == [
        (date(2024, 1, 1), False, 1, 0, 8, 3, -1.4054, "elastic"),
        (date(2024, 4, 1), False, 3, 2, 8, 3, -1.4054, "elastic"),
        (date(2024, 10, 1), True, 4, 2, 9, 4, -1.7027, "elastic"),
    ]
    assert (
        release_log[0].data_sha256
        == hashlib.sha256(csv_text.encode()).hexdigest()
        != release_log[1].data_sha256
    )
    paths_before = set(Path(release_dir).rglob("*"))
    assert (
        fitting.publish_release(spark, data_dir, release_dir).collect() == release_log
    )
    assert set(Path(release_dir).rglob("*")) == paths_before


def test_refit_refreshes_all_artifacts_without_breaking_existing_readers(
    spark, tmp_path
):
    previous_estimates_df = publish(
        spark, tmp_path / "release", [{"product": "p", "elasticity": -2.0}]
    ).estimates()
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(CURVES))
    )
    fitting.estimate_elasticities(spark, data_dir, str(tmp_path / "release"))
    assert (
        fitting.catalogue_summary(spark, data_dir, str(tmp_path / "release"))
        .first()
        .total_products
        == 8
    )
    assert (
        read_stored_model_card(tmp_path / "release")["summary"]["total_products"] == 8
    )
    assert previous_estimates_df.first().product == "p"


def test_scoring_from_release_does_not_require_observations(spark, tmp_path):
    release_dir = str(tmp_path / "release")
    publish(spark, tmp_path / "release", [{"product": "p", "elasticity": -2.0}])
    data_dir = add_parquet_file(
        tmp_path,
        "price_plans",
        [(1, 1, "p", -0.1, day_timestamp(0)), (2, 1, "P", -0.1, day_timestamp(0))],
    )
    scored_df = scoring.score_price_plans(
        spark, data_dir, release_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(scored_df, [(1, 1, "p", -0.1, -2.0, "elastic", 90.0, 23.5, 11.1)])
    assert [
        row.line_id
        for row in read_output(spark, str(tmp_path), "unscored_lines").collect()
    ] == [2]


def test_validation_counts_violations_without_repairing_them(spark, tmp_path):
    tampered_estimates = [
        {"product": "elastic", "elasticity": -2.0},
        {"product": "short", "elasticity": -2.0},
        {"product": "positive", "elasticity": 2.0},
        {"product": "noisy", "elasticity": -2.0, "r2": None},
        {"product": "never observed", "elasticity": -2.0, "r2": float("nan")},
    ]
    publish(spark, tmp_path / "release", tampered_estimates)
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(CURVES))
    )
    expected = [
        ("qualification", 5, 2, False),
        ("reliable_bounds", 5, 3, False),
        ("discount_lifts_demand", 5, 1, False),
        ("summary", 1, 0, True),
    ]
    assert_same_rows(
        fitting.validate_release(spark, data_dir, str(tmp_path / "release")), expected
    )


def test_model_card_must_be_single_valid_json_object(spark):
    # Synthetic model cards, most of them deliberately malformed.
    valid_json = '{"schema_version": "1.0", "dataset": "caf\\u00e9", "summary": {"total_products": 3}, "extra": [1]}'
    unreadable = [
        None,
        "",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + "]",
        valid_json * 2,
        f"{valid_json},{valid_json}",
    ]
    expected_by_text = {
        **dict.fromkeys(
            [*unreadable, valid_json.replace('"', "'")], ("unreadable", None, None)
        ),
        **dict.fromkeys(
            [valid_json, f"\n {json.dumps(json.loads(valid_json), indent=2)}\n"],
            ("ok", "café", 3),
        ),
        **dict.fromkeys(
            [valid_json.replace("1.0", "2.0"), valid_json.replace('"1.0"', "1.0")],
            ("other_version", "café", 3),
        ),
        valid_json.replace('"dataset"', '"most_elastic": 5, "dataset"'): (
            "ok",
            "café",
            3,
        ),
        "{}": ("other_version", None, None),
    }
    result_df = cards.summarize_cards(
        make_df(spark, enumerate(expected_by_text), "model_cards")
    ).orderBy("card_id")
    assert (
        dict(
            zip(
                expected_by_text,
                result_df.select("status", "dataset", "total_products").collect(),
                strict=True,
            )
        )
        == expected_by_text
    )


def test_reads_multiline_model_card_file(spark, tmp_path):
    card = {
        "schema_version": "1.0",
        "most_elastic": [{"product": "b", "ci95": [-3]}, None],
        "least_elastic": None,
    }
    (tmp_path / "card.json").write_text(json.dumps(card, indent=2))
    rankings_df = cards.extract_rankings(read_card_files(spark, str(tmp_path))).select(
        "rank", "product", "ci_low", "ci_high"
    )
    assert_same_rows(rankings_df, [(1, "b", -3.0, None), (2, None, None, None)])


def test_cli_fits_scores_and_validates_release(
    spark, extract, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    release_dir = str(tmp_path / "release")
    data_dir = add_parquet_file(
        tmp_path, "price_observations", make_observations(curve_points(CURVES))
    )
    assert (
        cli.main(["what_if", "--release-dir", release_dir, "--product", "short"]) == 2
    )
    assert (
        cli.main(
            [
                "fit_extracts",
                "--input-dir",
                str(extract),
                "--output-dir",
                release_dir,
                "--min-rows",
                "11",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "what_if",
                "--release-dir",
                release_dir,
                "--product",
                "short",
                "--change",
                "-0.5",
            ]
        )
        == 0
    )
    assert re.search(r"300\.0\|\s+100\.0\|", capsys.readouterr().out)

    validate_args = [
        "validate_release",
        "--data-dir",
        data_dir,
        "--release-dir",
        release_dir,
    ]
    assert cli.main(validate_args) == 1
    assert (
        cli.main(
            [
                *validate_args,
                "--min-rows",
                "11",
                "--result-dir",
                str(tmp_path / "checks"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 4


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_commands()) <= set(capsys.readouterr().out.split())
