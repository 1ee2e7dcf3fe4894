"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ra tu ne shi va po de".split(),
    "bb": "qué xö zul bré fyn gwä ôt jüs ëc hiç".split(),
    "cc": "да ло ми ру че жи на по ве ск".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """node parent component bucket tile n count key value row score label quality content start
    anchor segments spans words position fingerprint length document passage blob version chosen given place line
    removed_lines findings counted seed statistics suspects dimensions shard section leaf rank tree index width hash
    note root proof pair links high low copies cell lane""".split()


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate a text of `n_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int, str | None]]:
    """Return null, blank, non-alphabetic, non-BMP Unicode, repetitive and very long texts, each with a unique ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "12 345 !?",
        "x",
        "Ünï ÇODE İ ǅ \U0001f600 中文字 ▁ \x00 nbsp here",
        "ab" * 700,
        "z" * 3000,
        random_text(random.Random(99), 30_000),
    ]
    return list(enumerate(texts, first_id))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `extra_fields`, plus dummy columns to expose name collisions."""
    df = spark.createDataFrame(
        list(rows),
        "doc_id BIGINT, text STRING" + (extra_fields and f", {extra_fields}"),
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `vec_id` and `embedding`, plus dummy columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components by brute force, mapping each node to the smallest node in its component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
