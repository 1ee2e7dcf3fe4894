"""Tests that corpus queries match their equivalent SQL statements in DuckDB."""

import pytest

from pricelever.llm import queries, statements
from tests.comparison import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.manifest_audit: statements.MANIFEST_AUDIT_SQL,
    queries.embedding_groups: statements.EMBEDDING_GROUPS_SQL,
}


def assert_query_matches_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_full_tables(spark, medium_dir, query):
    assert_query_matches_sql(spark, query, medium_dir)


def test_embedding_groups_match_sql_on_chained_and_edge_case_vectors(spark, tmp_path):
    chain = [[1.0, 0.9], [1.0, 0.0], [1.0, 0.4], [1.0, 0.4], [-1.0, 0.0]]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(chain + edge_cases), "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_query_matches_sql(spark, queries.embedding_groups, str(tmp_path))
