"""Tests for the secret scan against a Python regex reference, and for its ledger across incremental runs."""

import hashlib
import random
import re

from pricelever.llm import queries
from pricelever.llm.secret_scan import BASE_RULES, Rule, read_ledger, scan
from tests.llm.corpora import make_documents_df, edge_case_rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
# All credentials in this file are fake test values.
FRAGMENTS = [
    "token",
    "API_Key",
    "toKen",
    "=",
    " : ",
    '"',
    "abc",
    "0123456789ab",
    "AKIA",
    "X" * 8,
    " ",
    "\U0001f600",
]


def brute_force(text):
    findings = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_random_fragments_and_edge_cases_match_brute_force(spark, both_joins):
    rng = random.Random(24)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(150)))) for i in range(300)
    ]
    rows += [
        *edge_case_rows(),
        (None, "token=token: abcdefgh"),
        (400, "secret=123456 " * 20_000),
        *rows[:5],
    ]
    actual = scan(make_documents_df(spark, rows), rules=BASE_RULES).collect()
    assert len(actual) == len(rows) and {
        finding.kind for row in actual for finding in row.findings
    } == {kind for kind, *_ in PATTERNS}
    assert all(
        list(map(tuple, row.findings)) == brute_force(dict(rows)[row.doc_id])
        for row in actual
    )


def test_scans_only_new_text_rule_pairs(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    schema = "path STRING, revision INT, text STRING"
    history = [
        ("a.cfg", 1, "passwd: madeup1"),
        ("a.cfg", 2, "clean"),
        ("copy.cfg", 1, "passwd: madeup1"),
    ]

    def run_scan(rows, rules):
        result = (
            scan(spark.createDataFrame(rows, schema), ledger_dir, rules)
            .sort("path", "revision")
            .collect()
        )
        return [
            [finding.kind for finding in row.findings] for row in result
        ], read_ledger(spark, ledger_dir).count()

    assert run_scan(history, BASE_RULES) == ([["assign"], [], ["assign"]], 2 * 3)
    assert run_scan(history, BASE_RULES) == ([["assign"], [], ["assign"]], 2 * 3)
    history += [("a.cfg", 3, "passwd: madeup1"), ("new.cfg", 1, "f" * 24)]
    assert run_scan(history, BASE_RULES) == (
        [["assign"], [], ["assign"], ["assign"], ["hex"]],
        3 * 3,
    )
    stricter_rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{32,}")]
    assert run_scan(history, stricter_rules) == (
        [["assign"], [], ["assign"], ["assign"], []],
        3 * 4,
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_rerun_shuffles_only_new_texts(spark, tmp_path):
    rng, shuffle_bytes = random.Random(33), []
    rows = [
        (i, "".join(rng.choices("ghijklmnopqrstuvwxyz", k=20_000))) for i in range(101)
    ]
    for count in (100, 100, 101):
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            len(scan(make_documents_df(spark, rows[:count]), str(tmp_path)).collect())
            == count
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert max(shuffle_bytes[1:]) < shuffle_bytes[0] / 10


def test_ignores_output_of_interrupted_run(spark, tmp_path):
    incomplete_dir = tmp_path / "interrupted"
    incomplete_dir.mkdir()
    # Write a deliberately truncated Parquet file.
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    [row] = scan(
        make_documents_df(spark, [(1, "see ftp://me:madeup@host.example")]),
        str(tmp_path),
    ).collect()
    assert list(map(tuple, row.findings)) == [("url_login", 7, 20)]


def test_empty_and_full_tables(spark, medium_dir):
    assert scan(make_documents_df(spark, [])).isEmpty()
    texts = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.secret_findings(spark, medium_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = [
            ":".join(map(str, finding)) for finding in brute_force(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
