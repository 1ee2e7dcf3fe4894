"""Tests for language identification."""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, expr, when

from corpus_pipeline import keep_known_languages
from pricelever.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES_BY_LANGUAGE,
    make_documents_df,
    edge_case_rows,
    random_text,
)


def make_labelled_df(spark):
    rng = random.Random(2)
    rows = [
        (i, random_text(rng, 150, lang), lang)
        for i, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 20 + ["bb"] * 5)
    ]
    noisy_rows = [
        (None, random_text(rng, 150, "aa"), "bb"),
        (1, None, "aa"),
        (1, "qqq", None),
    ]
    return make_documents_df(spark, rows + noisy_rows, "lang STRING")


def predict_languages(spark, model, texts):
    prediction = language.identify_language(col("text"), model).alias("verdict")
    return [
        tuple(row.verdict)
        for row in make_documents_df(spark, enumerate(texts))
        .select(prediction)
        .collect()
    ]


def test_held_out_accuracy(spark, medium_dir):
    labels_df = queries.read(spark, medium_dir, "documents").select("doc_id", "lang")
    result = queries.language_id(spark, medium_dir).join(labels_df, "doc_id").toPandas()
    held_out = result[result.held_out]
    assert len(result) == labels_df.count() and result.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.95


def ngrams(text):
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", (text or "").lower()), ""])
    return [
        normalized[start : start + order]
        for order in (3, 4)
        for start in range(len(normalized) - order + 1)
    ]


def ngrams_by_language(rows):
    """Build each language's n-gram vocabulary from (text, language) rows."""
    counts = defaultdict(Counter)
    n_docs = Counter(lang for _, lang in rows)
    for text, lang in rows:
        counts[lang].update(ngrams(text))
    rates = defaultdict(dict)
    max_lower_bound = Counter()
    for lang, lang_counts in counts.items():
        total, counts_desc = lang_counts.total(), sorted(
            lang_counts.values(), reverse=True
        )
        min_count = next(
            n
            for n, covered in zip(counts_desc, itertools.accumulate(counts_desc))
            if covered >= 0.99 * total
        )
        for gram, n in lang_counts.items():
            if n >= min_count:
                rates[lang][gram] = n / total
                max_lower_bound[gram] = max(
                    max_lower_bound[gram],
                    n / total * max(1 - 1.5 / math.sqrt(min(n, n_docs[lang])), 0) ** 2,
                )
    return {
        lang: {
            gram
            for gram, rate in lang_rates.items()
            if rate >= 0.2 * max_lower_bound[gram]
        }
        for lang, lang_rates in rates.items()
    }


def test_filters_match_exact_sets_and_ignore_held_out_labels(
    spark, small_dir, tmp_path
):
    docs_df = queries.read(spark, small_dir, "documents")
    rows = {row.doc_id: row for row in docs_df.collect()}
    held_out = [doc_id for doc_id in rows if zlib.crc32(b"%d" % doc_id) % 4 == 2]
    vocabularies = ngrams_by_language(
        [(row.text, row.lang) for doc_id, row in rows.items() if doc_id not in held_out]
    )
    relabelled_df = docs_df.withColumn(
        "lang", when(col("doc_id").isin(held_out), "wrong").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions = queries.language_id(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out
    ) and len(predictions) == len(rows)
    for row in predictions:
        grams = ngrams(rows[row.doc_id].text) or [None]
        hit_rates = {
            lang: sum(gram in vocab for gram in grams) / len(grams)
            for lang, vocab in vocabularies.items()
        } | {"und": 0}
        assert [row.score, hit_rates[row.lang_pred]] == [
            pytest.approx(max(hit_rates.values()), abs=0.01)
        ] * 2


@pytest.mark.parametrize("n_labels", [100, 1000])
def test_singleton_labels_do_not_degrade_common_language_accuracy(
    spark, large_dir, n_labels
):
    docs_df = queries.read(spark, large_dir, "documents")
    english_ids = [
        row.doc_id for row in docs_df.filter("lang = 'en'").select("doc_id").collect()
    ]
    is_rare = expr(
        f"doc_id IN {tuple(random.Random(32).sample(english_ids, n_labels))}"
    )
    docs_df = docs_df.withColumn(
        "lang", when(is_rare, col("doc_id").cast("string")).otherwise(col("lang"))
    )
    model = language.fit(docs_df, max_bytes=2**24)
    assert (
        len(model.languages) > 0.95 * n_labels and sum(map(len, model.planes)) <= 2**24
    )
    is_correct = language.identify_language(col("text"), model)["lang_pred"] == "en"
    assert (
        docs_df.filter("lang = 'en' AND doc_id % 5 = 0")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.99
    )


def test_fit_raises_when_max_bytes_is_too_small(spark):
    with pytest.raises(ValueError, match="cannot hold"):
        language.fit(make_labelled_df(spark), max_bytes=100)


def test_predictions_for_unseen_edge_case_and_unknown_texts(spark):
    rng = random.Random(3)
    model = language.fit(make_labelled_df(spark))
    unseen_preds = predict_languages(
        spark,
        model,
        [random_text(rng, 8, lang).upper() for lang in SYLLABLES_BY_LANGUAGE],
    )
    assert [lang for lang, _ in unseen_preds] == list(SYLLABLES_BY_LANGUAGE) and all(
        score > 0.9 for _, score in unseen_preds
    )

    edge_case_preds = predict_languages(
        spark, model, [text for _, text in edge_case_rows()]
    )
    assert edge_case_preds[:4] == [("und", 0.0)] * 4
    assert (
        edge_case_preds[7] == (model.languages[model.totals.argmax()], 0.0)
        and edge_case_preds[8][0] == "aa"
    )


def test_prediction_uses_full_text(spark):
    rng = random.Random(4)
    text = random_text(rng, 40_000, "aa") + " " + random_text(rng, 60_000, "cc")
    [(lang, score)] = predict_languages(
        spark, language.fit(make_labelled_df(spark)), [text]
    )
    assert lang == "cc" and score == pytest.approx(0.6, abs=0.05)


def test_score_corrects_for_false_positives(spark):
    model = language.fit(make_labelled_df(spark), max_bytes=2**10)
    greek_text = "".join(random.Random(5).choices("αβγδεζηθικλμνξοπρστυφχψω", k=50_000))
    assert model.false_positive_rates.min() > 0.2
    assert predict_languages(spark, model, [greek_text])[0][1] < 0.05


@pytest.mark.parametrize("n_docs", [200, 300, 1500])
def test_identifies_large_alphabet_language_across_corpus_sizes(spark, n_docs):
    # Synthetic language with no spaces and 3,500 Zipf-distributed characters. 250 documents contain 500,000 n-grams.
    rng = random.Random(6)
    weights = [1 / rank for rank in range(1, 3501)]

    def generate_text(first_codepoint):
        return "".join(
            map(
                chr,
                rng.choices(
                    range(first_codepoint, first_codepoint + len(weights)),
                    weights,
                    k=1000,
                ),
            )
        )

    labelled_rows = [(i, generate_text(0x4E00), "zz") for i in range(n_docs)] + [
        (n_docs, random_text(rng, 150), "aa")
    ]
    docs_df = make_documents_df(
        spark, [*labelled_rows, (-1, generate_text(0xAC00), None)], "lang STRING"
    )
    assert sorted(
        row.doc_id for row in keep_known_languages(spark, docs_df, "").collect()
    ) == list(range(n_docs + 1))
    assert language.fit(docs_df).false_positive_rates.max() < 0.05


def test_fit_prunes_long_tail_ngrams(spark):
    rows = [(1, random_text(random.Random(7), 60_000), "aa"), (2, "qwxyz", "aa")]
    assert predict_languages(
        spark, language.fit(make_documents_df(spark, rows, "lang STRING")), ["qwxyz"]
    ) == [("aa", 0.0)]


def test_supports_more_than_eight_languages(spark):
    texts = [letter * 9 for letter in "abcdefghijklmnopqrst"]
    model = language.fit(
        make_documents_df(spark, [(0, text, text[0]) for text in texts], "lang STRING")
    )
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        text[0] for text in texts
    ]


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(
        spark, language.fit(make_documents_df(spark, [], "lang STRING")), ["kalo"]
    ) == [("und", 0.0)]
