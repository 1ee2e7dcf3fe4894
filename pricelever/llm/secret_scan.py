"""Scan every version of every file for secrets, once per distinct content and rule, using only built-in functions.

Each text is a *blob* keyed by its SHA-256, and each rule is versioned by a hash of its definition. The *ledger*
records the findings for every scanned (blob, rule) pair, including pairs with none. Later runs are incremental and
scan only the missing pairs: new blobs, and all blobs for a new or changed rule. Secret values are never stored.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from pricelever.llm.frames import bind_once, broadcast_if_small, text_or_empty
from pricelever.sources import files
from pricelever.workspace import materialize, new_work_folder

LEDGER_SCHEMA = (
    "blob BINARY, rule_version STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
MAX_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    A finding is a leftmost, non-overlapping match of `pattern` whose `group` has at least `min_length` characters.
    The pattern is a Java regular expression and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read all scanned (blob, rule) pairs. Pairs from an interrupted write are ignored, so they get rescanned."""
    paths = [
        files.literal(f"{ledger_dir}/{name}")
        for name in files.list_complete_subfolders(spark, ledger_dir)
    ]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def _find_rule_matches(rule: Rule) -> Column:
    """For each match in `text`, return its `length`, `gap` from the previous match, and whether it `passes` the rule."""
    pattern = lit(rule.pattern)

    def build_match_structs(matches: Column) -> Column:
        parts = arrays_zip(
            matches.alias("whole"),
            F.slice(split("text", pattern), 1, size(matches)).alias("before"),
            (
                regexp_extract_all("text", pattern, rule.group)
                if rule.group
                else matches
            ).alias("checked"),
        )
        return transform(
            when(size(matches) > 0, parts),
            lambda part: struct(
                length(part["before"]).alias("gap"),
                length(part["whole"]).alias("length"),
                (length(part["checked"]) >= rule.min_length).alias("passes"),
            ),
        )

    return bind_once(regexp_extract_all("text", pattern, 0), build_match_structs)


def _prefilter_blobs(blobs: DataFrame, pending: DataFrame) -> DataFrame:
    """Keep rows whose `blob` is in the materialised `pending` table, plus false positives, without shuffling them.

    The hashes are broadcast as a single-hash Bloom filter of at most `MAX_BITMAP_WORDS` words. Tens of millions of
    hashes saturate the bitmap, which raises the false positive rate.
    """
    bit_index = f"pmod(xxhash64(blob), {64 * MAX_BITMAP_WORDS})"
    word_index = expr(f"{bit_index} DIV 64")
    mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap = pending.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    # The explode stops Spark from recomputing the content hash for each reference to it.
    keyed = blobs.withColumn("blob", explode(array("blob"))).withColumn(
        "word", word_index
    )
    return (
        keyed.join(broadcast(bitmap), "word")
        .filter(col("bits").bitwiseAND(mask) != 0)
        .select(*blobs.columns)
    )


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, n_rules: int
) -> DataFrame:
    """Return one `text` per `blob` not yet scanned by every rule, with the rule versions already applied in `seen`.

    Only content hashes are joined to the ledger, and fully scanned texts are prefiltered before the shuffle.
    """
    if ledger.isEmpty():
        return blobs.dropDuplicates(["blob"]).withColumn(
            "seen", lit(None).cast("array<string>")
        )
    scanned = ledger.groupBy("blob").agg(collect_set("rule_version").alias("seen"))
    blob_hashes = blobs.select("blob").distinct().join(scanned, "blob", "left")
    pending = materialize(blob_hashes.filter(f"seen IS NULL OR size(seen) < {n_rules}"))
    return (
        _prefilter_blobs(blobs, pending).dropDuplicates(["blob"]).join(pending, "blob")
    )


def _scan_new_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan the pairs of `blobs` (`blob`, `text`) and `rules` missing from the ledger, and return their ledger rows."""
    scans = [
        when(
            col("seen").isNull() | ~array_contains("seen", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                _find_rule_matches(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _find_unscanned_blobs(blobs, ledger, len(rules))
        .select("blob", inline(array_compact(array(*scans))))
        .selectExpr(
            "blob", "rule_version", "posexplode_outer(matches) AS (ordinal, found)"
        )
        .withColumn("end", expr("sum(found.gap + found.length)").over(running_window))
        .groupBy("blob", "rule_version")
        .agg(
            expr(
                "collect_list(if(found.passes, struct(`end` - found.length AS start, `end`), NULL)) AS spans"
            )
        )
    )


def _aggregate_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect `findings` per blob, sorted by start offset and then rule order. Blobs with none are omitted."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_position)
    spans = ledger.select(
        "blob", rule_position.alias("rule"), kind.alias("kind"), inline("spans")
    )
    sorted_spans = "sort_array(collect_set(struct(start, rule, kind, `end`)))"
    return spans.groupBy("blob").agg(
        expr(
            f"transform({sorted_spans}, s -> struct(s.kind, s.start, s.end)) AS findings"
        )
    )


def scan(
    versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return each row of `versions` with `findings` in place of its `text`.

    Other columns, such as a path and a revision, are passed through and may contain nulls or duplicates; an existing
    `findings` column is replaced. A finding has a `kind`, and the `start` and exclusive `end` of the full match as
    zero-based code point offsets. Null text is treated as empty, long texts are scanned in full, and empty input
    returns an empty result. If `ledger_dir` is omitted, a new ledger is created in the work folder.
    """
    if not rules:
        raise ValueError("At least one rule is needed.")
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    ledger_dir = ledger_dir or new_work_folder(spark, "ledger")
    content_hash = unhex(sha2(text_or_empty(), 256)).alias("blob")
    is_active_rule = col("rule_version").isin([rule.version for rule in rules])

    blobs = versions.select(content_hash, text_or_empty().alias("text"))
    new_entries = _scan_new_blobs(
        blobs, read_ledger(spark, ledger_dir).filter(is_active_rule), rules
    )
    new_entries.write.parquet(f"{ledger_dir}/{uuid.uuid4().hex}")

    findings = materialize(
        _aggregate_findings(
            read_ledger(spark, ledger_dir).filter(is_active_rule), rules
        )
    )
    n_findings = findings.selectExpr("coalesce(sum(size(findings)), 0)").first()[0]
    keyed_versions = versions.select(struct("*").alias("version"), content_hash)
    return keyed_versions.join(
        broadcast_if_small(findings, n_findings), "blob", "left"
    ).select(
        *[
            keyed_versions["version"][name].alias(name)
            for name in versions.drop("text", "findings").columns
        ],
        coalesce("findings", array()).alias("findings"),
    )
