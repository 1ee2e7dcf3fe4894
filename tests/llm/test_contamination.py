"""Test winnowing-based contamination detection against a brute-force lookup of every n-gram."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql.functions import coalesce, lit, split

from pricelever.llm import queries
from pricelever.llm.contamination import drop_contaminated, find_overlap, winnow
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(min(len(item_words), max(len(item_words) - 12, 1))):
            ngram_index[item_words[start : start + 13]].add(item_id)
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] or 0, len(words(row[1])))
    ):
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_words) - size + 1):
                if source_ids := ngram_index.get(doc_words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(source_id)
                        for source_id in source_ids
                        if source_id is not None
                    )
        yield doc_id, len(doc_words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(doc_words)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").withColumn(
        "doc_id", lit(1)
    )


def collect_overlap(spark, rows, items):
    overlap_df = find_overlap(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("document")
    return list(
        map(tuple, overlap_df.sort(coalesce("doc_id", lit(0)), "n_words").collect())
    )


def test_overlap_matches_brute_force_across_item_lengths_and_edge_cases(
    spark, both_joins
):
    rng = random.Random(18)
    items = [(size, random_text(rng, size, "bb")) for size in [*range(1, 16), 40]]
    items += [
        (100, items[-1][1]),
        (101, None),
        (102, "..."),
        (None, random_text(rng, 20)),
        (103, "no " * 14),
        items[3],
    ]
    rows = [
        *edge_case_rows(),
        (None, items[12][1]),
        (None, "ka"),
        (500, "No, " * 40),
        (500, "No, " * 40),
        (500, "no " * 12),
    ]
    for doc_id in range(1, 200):
        quoted_words = (rng.choice(items)[1] or "").split()[
            rng.choice([0, 0, 1]) : rng.choice([12, 13, 14, 99])
        ]
        excerpt = (
            rng.choice([" ", ", ", "\n_"])
            .join(quoted_words)
            .replace("z", "Z")
            .replace("é", rng.choice("éééÉ"))
        )
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.choice([0, 3, 250]))} {excerpt} {random_text(rng, rng.choice([0, 5]))}",
            )
        )
    assert collect_overlap(spark, rows, items) == list(brute_force(rows, items))


def test_winnow_selects_sparse_positions_with_bounded_gaps(spark):
    text_df = spark.createDataFrame(
        [(random_text(random.Random(19), 3000),)], "text STRING"
    )
    positions = text_df.select(winnow(split("text", " "), 13)["position"]).first()[0]
    assert (
        len(positions) < 900
        and max(b - a for a, b in zip([0, *positions], positions, strict=False)) <= 7
    )


def test_drop_contaminated_uses_five_percent_threshold(spark):
    rng = random.Random(20)
    item = random_text(rng, 13, "cc")
    rows = [
        (1, f"{item} {random_text(rng, 247)}"),
        (2, f"{item} {random_text(rng, 248)}"),
        (None, item),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_overlap_handles_empty_tables(spark):
    assert collect_overlap(spark, [], [(1, "ka")]) == []
    assert collect_overlap(spark, [(1, "ka lo")], []) == [(1, 2, 0, [], False)]


def test_benchmark_overlap_query_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    items = queries.read(spark, medium_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, matched_ids, contaminated in brute_force(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_overlap(spark, medium_dir).collect()))
        == expected
    )
