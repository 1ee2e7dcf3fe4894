"""End-to-end tests for the corpus pipeline, using a corpus with a test case for each stage."""

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from pricelever.llm.pieces import load_vocabulary
from pricelever.llm.segmentation import decode
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

METADATA_SCHEMA = "lang STRING, source STRING, n_chars BIGINT"


def write_input_tables(spark, directory, document_rows, benchmark_rows):
    make_documents_df(spark, document_rows, METADATA_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id BIGINT, text STRING").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(25)
    clean_texts = {
        i: f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for i in range(30)
    }
    benchmark_text = random_text(rng, 20)
    long_text = edge_case_rows()[-1][1]
    stage_cases = {
        40: None,
        41: "12 345",
        42: "αβγ δεζ ηθι κλμ",
        43: clean_texts[0],
        44: clean_texts[1].split("\n")[0] + "\nkalo mira tune",
        45: clean_texts[2].replace("\n", " "),
        46: f"{random_text(rng, 30)} {benchmark_text}",
        47: long_text,
    }
    rows = [(i, text, "aa", None, 0) for i, text in clean_texts.items()] * 2
    rows += [
        (i, text, None, "web", None)
        for i, text in [*stage_cases.items(), (None, "shiva pode")]
    ]
    data_dir = write_input_tables(
        spark, tmp_path / "tables", rows, [(0, benchmark_text)]
    )
    output_dir = str(tmp_path / "out")

    result = corpus_pipeline.run(spark, data_dir, output_dir)
    decoded = dict(
        result.select("doc_id", decode(col("ids"), load_vocabulary())).collect()
    )
    assert decoded == clean_texts | {
        44: "kalo mira tune",
        47: long_text,
        None: "shiva pode",
    }
    assert result.count() == 3 * len(decoded)

    remaining_ids = {None, *clean_texts, *stage_cases}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42}, {43}, {45}, {46}], strict=False
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{name}/*")
        remaining_ids -= dropped_ids
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
    assert stage_df.filter("n_chars != length(text)").isEmpty()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == result.count()


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    ("number", "rows_out"), [(0, 0), (1, 2), (2, 2), (3, 3), (4, 3)]
)
def test_each_stage_handles_null_rows(spark, small_dir, number, rows_out):
    docs = make_documents_df(
        spark, [(None,) * 5, (1, *[None] * 4), (1, *[None] * 4)], METADATA_SCHEMA
    )
    assert (
        len(corpus_pipeline.STAGES[number][1](spark, docs, small_dir).collect())
        == rows_out
    )


def test_language_filter_keeps_valid_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, small_dir).count()
        >= 0.99 * docs.count()
    )


def test_language_filter_does_not_drop_unlabeled_corpus(spark):
    docs = make_documents_df(
        spark,
        [(1, "kalo mira", None), (2, "12 345", None), (3, None, None)],
        "lang STRING",
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents]
)
def test_dedup_keeps_max_row_when_id_and_text_match(spark, stage):
    docs = make_documents_df(
        spark, [(1, "kalo mira", "aa", source, 9) for source in "bca"], METADATA_SCHEMA
    )
    assert [row.source for row in stage(spark, docs, "").collect()] == ["c"]
