"""Tests for embedding grouping against an all-pairs reference, and for the bounds that prune most pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from pricelever.llm import quantised, queries
from pricelever.llm.similar_vectors import (
    drop_similar_vectors,
    group_similar_vectors,
    assign_vectors_to_tiles,
)
from tests.llm.corpora import make_embeddings_df, brute_force_components


def brute_force(points, threshold=0.9):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(points), dtype=bool
    )
    roots = brute_force_components(range(len(points)), np.argwhere(adjacency).tolist())
    return [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()]


def collect_vector_groups(spark, rows, **options):
    return list(
        map(
            tuple,
            group_similar_vectors(make_embeddings_df(spark, rows), **options)
            .sort("vec_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_similarity_bounds_never_misclassify_pairs(dimensions):
    rng = np.random.default_rng(dimensions)
    unit_vectors = quantised.l2_normalize(rng.standard_t(2, size=(300, dimensions)) + 2)
    codes = quantised.quantise(unit_vectors)
    similarities = unit_vectors @ unit_vectors.T
    for threshold in np.quantile(similarities, [0.1, 0.5, 0.99]):
        rows, is_match, is_uncertain = quantised.classify_tile_pairs(
            codes, codes, threshold
        )
        assert (similarities[rows][is_match] >= threshold).all() and (
            similarities[rows][~is_match & ~is_uncertain] < threshold
        ).all()
        assert (np.delete(similarities, rows, axis=0) < threshold).all()


def test_clusters_chains_and_duplicates_across_tiles_match_brute_force(
    spark, both_joins
):
    rng = np.random.default_rng(32)
    clusters = np.repeat(rng.normal(size=(12, 12)), 50, axis=0) + 0.4 * rng.normal(
        size=(600, 12)
    )
    arc = np.pad(
        [[math.cos(0.45 * step), math.sin(0.45 * step)] for step in range(12)],
        ((0, 0), (0, 10)),
    )
    points = np.vstack(
        [clusters * rng.lognormal(size=(600, 1)), arc, rng.normal(size=(200, 12))]
    )
    points = rng.permutation(
        np.vstack([points, points[:20], np.tile(points[0], (300, 1))])
    )
    assert collect_vector_groups(
        spark, enumerate(points.tolist()), tile_values=500
    ) == brute_force(points)


def test_classifies_pairs_at_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [*make_unit_vector(0.9 + 1e-12), 0.0, 0.0]),
        (3, [0.0, 0.0, 1.0, 0.0]),
    ]
    rows += [
        (4, [0.0, 0.0, *make_unit_vector(0.9 - 1e-12)]),
        (5, [3.0, 1.0, 0.0]),
        (6, [3.0, 0.0, 1.0]),
    ]
    assert [row[1:3] for row in collect_vector_groups(spark, rows)] == [
        (1, 1),
        (1, 1),
        (0, 3),
        (0, 4),
        (1, 5),
        (1, 5),
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, math.inf],
        [1.0, 1.0, 0.0],
    ]
    similar_rows = [
        (20, [1e300, 1e300]),
        (21, [5e-324, 5e-324]),
        (22, [1.0, 1.0]),
        (22, [-1.0, 0.0]),
    ]
    actual = collect_vector_groups(
        spark, [*enumerate(edge_cases), *similar_rows, (None, [1.0, 1.0])]
    )
    assert actual[: len(edge_cases) + 1] == [
        (i, 0, i, True) for i in (None, *range(len(edge_cases)))
    ]
    assert actual[len(edge_cases) + 1 :] == [
        (i, 2, 20, i == 20) for i, _ in similar_rows
    ]


def test_prunes_comparisons_between_separate_clusters(spark):
    rng = np.random.default_rng(33)
    points = np.repeat(rng.normal(size=(40, 64)), 100, axis=0) + 0.1 * rng.normal(
        size=(4000, 64)
    )
    distinct_df = make_embeddings_df(spark, enumerate(points.tolist())).selectExpr(
        "vec_id", "embedding"
    )
    distinct_df = distinct_df.withColumns({"dimensions": lit(64), "copies": expr("1L")})
    members_df, probes_df = assign_vectors_to_tiles(distinct_df, 0.9, tile_values=6400)
    assert members_df.select(
        "tile"
    ).distinct().count() >= 40 and probes_df.count() < len(points)


def test_empty_and_full_tables(spark, large_dir):
    assert collect_vector_groups(spark, []) == []
    embeddings_df = queries.read(spark, large_dir, "embeddings")
    points = np.array([row.embedding for row in embeddings_df.sort("vec_id").collect()])
    assert sorted(
        map(tuple, queries.embedding_groups(spark, large_dir).collect())
    ) == brute_force(points)
    assert sorted(
        map(tuple, group_similar_vectors(embeddings_df, 0.42).collect())
    ) == brute_force(points, 0.42)


def test_drop_similar_vectors_preserves_input_columns(spark):
    rows = [
        ("a", 1, [1.0, 0.0]),
        ("b", 2, [9.0, 1.0]),
        ("c", 3, [0.0, 1.0]),
        ("d", None, [1.0, 0.0]),
        (None, 4, None),
    ]
    embeddings_df = spark.createDataFrame(
        rows + rows[:2], "kept STRING, vec_id INT, embedding ARRAY<FLOAT>"
    )
    deduplicated_df = drop_similar_vectors(embeddings_df)
    assert deduplicated_df.schema == embeddings_df.schema
    assert sorted(str(row.kept) for row in deduplicated_df.collect()) == [
        "None",
        "a",
        "a",
        "c",
        "d",
    ]
