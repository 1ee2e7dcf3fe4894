"""Model cards: JSON records of a release's provenance and results."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricelever.functions.formulas import (
    add_derived_columns,
    to_aliased_columns,
    evaluate_once,
)
from pricelever.functions.numbers import round_half_even
from pricelever.operators.catalogue import SUMMARY_FIELDS, rank_extreme_elasticities
from pricelever.operators.estimation import ESTIMATE_FIELDS
from pricelever.operators.ordering import (
    RunningAggregate,
    first_per_key,
    with_running_aggregates_by_key,
)
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

SCHEMA_VERSION = "1.0"
UNKNOWN_DIGEST = "unknown"
DEFAULT_PROBLEM = "price elasticity of demand by product"

RANKING_NAMES = ("most_elastic", "least_elastic")
_PROVENANCE_FIELDS = ("created_at", "dataset", "data_sha256", "problem")
_ENTRY_FIELDS = {
    "product": "STRING",
    "elasticity": "DOUBLE",
    "ci95": "ARRAY<DOUBLE>",
    **{
        name: data_type
        for name, data_type in ESTIMATE_FIELDS.items()
        if name not in ("ci_low", "ci_high")
    },
}
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false')"


def _build_struct_ddl(fields: dict[str, str]) -> str:
    return f"STRUCT<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


# Read the version as a VARIANT to distinguish the string "1.0" from the number 1.0.
CARD_SCHEMA = _build_struct_ddl(
    {
        "schema_version": "VARIANT",
        **dict.fromkeys(_PROVENANCE_FIELDS, "STRING"),
        "summary": _build_struct_ddl(SUMMARY_FIELDS),
        **dict.fromkeys(RANKING_NAMES, f"ARRAY<{_build_struct_ddl(_ENTRY_FIELDS)}>"),
    }
)


@dataclass(frozen=True)
class Provenance:
    """Metadata about the run that produced a model card."""

    dataset: str
    data_sha256: str = UNKNOWN_DIGEST
    problem: str = DEFAULT_PROBLEM
    created_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def assemble(
    estimates: DataFrame,
    summary: DataFrame,
    provenance: Provenance,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a release's model card as a single nested row."""
    entries = add_derived_columns(
        rank_extreme_elasticities(estimates, settings), ci95="array(ci_low, ci_high)"
    ).select(
        "list_name",
        "rank",
        *to_aliased_columns(entry=f"struct({', '.join(_ENTRY_FIELDS)})"),
    )
    nested_summary = summary.select(
        *to_aliased_columns(summary=f"struct({', '.join(SUMMARY_FIELDS)})")
    )
    ranking_exprs = {
        name: f"sort_array(collect_list(if(list_name = '{name}', struct(rank, entry), NULL))).entry"
        for name in RANKING_NAMES
    }
    body = entries.unionByName(nested_summary, allowMissingColumns=True).agg(
        *to_aliased_columns(summary="max(summary)", **ranking_exprs)
    )
    header = {
        "schema_version": SCHEMA_VERSION,
        "created_at": provenance.created_at.astimezone(UTC).isoformat(
            timespec="seconds"
        ),
        "dataset": provenance.dataset,
        "data_sha256": provenance.data_sha256,
        "problem": provenance.problem,
    }
    return body.select(*(lit(value).alias(name) for name, value in header.items()), "*")


def parse_cards(raw_cards: DataFrame) -> DataFrame:
    """Parse `card_json` into card fields and a `status`. Malformed cards yield nulls instead of raising."""
    # Spark ignores content after the first JSON value and returns partial results for malformed input. To
    # validate a card, wrap it in an array with a trailing sentinel and check that exactly those two elements parse.
    with_sentinel_expr = f"from_json(concat('[', card_json, ',\"end of card\"]'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})"
    is_well_formed = rf"card_json RLIKE r'^\s*\{{' AND slice({with_sentinel_expr}, 2, 2) = array('end of card')"
    card_expr = evaluate_once(
        f"if({is_well_formed}, from_json(card_json, '{CARD_SCHEMA}', {_STRICT_JSON_OPTIONS}), NULL)"
    )
    status_expr = f"""CASE
        WHEN card IS NULL THEN 'unreadable'
        WHEN to_json(card.schema_version) = '"{SCHEMA_VERSION}"' THEN 'ok'
        ELSE 'other_version'
    END"""
    return raw_cards.select("card_id", *to_aliased_columns(card=card_expr)).select(
        "card_id",
        *to_aliased_columns(
            status=status_expr, schema_version="string(card.schema_version)"
        ),
        *(f"card.{name}" for name in _PROVENANCE_FIELDS),
        "card.summary.*",
        *(f"card.{name}" for name in RANKING_NAMES),
    )


def summarize_cards(raw_cards: DataFrame) -> DataFrame:
    """Return the provenance and summary metrics of each card."""
    return parse_cards(raw_cards).drop(*RANKING_NAMES)


def extract_rankings(raw_cards: DataFrame) -> DataFrame:
    """Explode the rankings of current-version cards into one row per entry, ranked by array position."""
    map_args = ", ".join(f"'{name}', {name}" for name in RANKING_NAMES)
    entries = (
        parse_cards(raw_cards)
        .filter("status = 'ok'")
        .selectExpr("card_id", f"explode(map({map_args})) AS (list_name, entries)")
        .selectExpr("card_id", "list_name", "posexplode(entries) AS (position, entry)")
        .select("card_id", "list_name", "position", "entry.*")
    )
    flattened = add_derived_columns(
        entries, rank="position + 1", ci_low="get(ci95, 0)", ci_high="get(ci95, 1)"
    )
    return flattened.select("card_id", "list_name", "rank", "product", *ESTIMATE_FIELDS)


def history(raw_cards: DataFrame) -> DataFrame:
    """Compare each run of a dataset with its previous run, deduplicating cards by dataset and creation time."""
    run_keys = ["dataset", "created_at"]
    metric_columns = ["reliable_products", "median_reliable_elasticity"]
    valid_cards = parse_cards(raw_cards).filter(
        "status = 'ok' AND dataset IS NOT NULL AND created_at IS NOT NULL"
    )
    projected = valid_cards.select(
        "card_id",
        *run_keys,
        *metric_columns,
        *to_aliased_columns(digest=f"nullif(data_sha256, '{UNKNOWN_DIGEST}')"),
    )
    runs = materialize(first_per_key(projected, run_keys, ["card_id"]))
    previous_run = RunningAggregate(
        "max",
        f"struct(created_at, card_id, digest, {', '.join(metric_columns)})",
        inclusive=False,
    )
    return with_running_aggregates_by_key(
        runs, ["dataset"], ["created_at"], previous=previous_run
    ).select(
        "card_id",
        *run_keys,
        *metric_columns,
        *to_aliased_columns(
            previous_card_id="previous.card_id",
            reliable_change="try_subtract(reliable_products, previous.reliable_products)",
            median_change=round_half_even(
                "median_reliable_elasticity - previous.median_reliable_elasticity", 4
            ),
            data_changed="digest != previous.digest",
        ),
    )
