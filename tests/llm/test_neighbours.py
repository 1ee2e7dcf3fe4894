"""Test LSH forest nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from pricelever.llm import neighbours, queries
from pricelever.llm.neighbours import nearest_neighbours
from tests.llm.corpora import make_embeddings_df as vectors


def brute_force(points, query_ids, k=10):
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(points[query_id], point), i)
            for i, point in points.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, pytest.approx(distance))
            for rank, (distance, i) in enumerate(ranked[:k], 1)
        )


def recall(results, points):
    exact_pairs = {
        (row[0], row[2])
        for row in brute_force(points, {row.query_id for row in results})
    }
    return len(exact_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        exact_pairs
    )


def test_recall_on_embeddings_table(spark, large_dir):
    points = dict(
        queries.read(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    actual = queries.nearest_vectors(spark, large_dir).collect()
    assert (
        len(actual) == 10 * sum(i % 100 == 0 for i in points)
        and recall(actual, points) >= 0.9
    )
    assert all(
        row.score == pytest.approx(math.dist(points[row.query_id], points[row.vec_id]))
        for row in actual
    )


def test_recall_on_uncentred_clusters_with_varying_norms(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 16)) * rng.lognormal(size=(30, 1))
    points = dict(
        enumerate(
            (
                50
                + centres[rng.integers(30, size=3000)]
                + 0.2 * rng.normal(size=(3000, 16))
            ).tolist()
        )
    )
    df = vectors(spark, list(points.items()))
    assert (
        recall(nearest_neighbours(df, df.filter("vec_id % 50 = 0")).collect(), points)
        >= 0.9
    )


def test_search_cost_scales_linearly_on_clustered_data(spark, monkeypatch):
    visit_dfs = []
    original_visits = neighbours.visits
    rng = np.random.default_rng(27)
    monkeypatch.setattr(
        neighbours,
        "visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
    )

    def measure_visits_per_query(n_clusters):
        points = np.repeat(
            rng.normal(size=(n_clusters, 32)), 20, axis=0
        ) + 0.1 * rng.normal(size=(20 * n_clusters, 32))
        df = vectors(spark, enumerate(points.tolist()))
        actual = nearest_neighbours(
            df, df.filter("vec_id % 100 = 0"), tile_values=32 * 100
        ).collect()
        assert (
            sum(row.query_id // 20 == row.vec_id // 20 for row in actual)
            == 10 * n_clusters // 5
        )
        return sum(visit_dfs.pop().count() for _ in range(len(visit_dfs))) / (
            n_clusters // 5
        )

    # The larger forest has about 960 ranges.
    small_cost = measure_visits_per_query(100)
    large_cost = measure_visits_per_query(800)
    assert large_cost < 1.5 * small_cost and large_cost < 20


def test_full_recall_is_exact_over_many_tiles_with_ties(spark):
    rng = np.random.default_rng(10)
    points = {
        i: (
            [1.0, 1.0, 1.0]
            if i % 3 == 0
            else rng.integers(1, 5, 3).astype(float).tolist()
        )
        for i in range(150)
    }
    df = vectors(spark, list(points.items()) * 2)
    neighbours_df = nearest_neighbours(
        df, df, recall=1.0, trees=4, tile_values=400
    ).orderBy("query_id", "rank")
    assert list(map(tuple, neighbours_df.collect())) == list(
        brute_force(points, points)
    )


def test_returns_k_neighbours_per_query_at_low_target_recall(spark):
    df = vectors(
        spark, list(enumerate(np.random.default_rng(28).normal(size=(300, 8)).tolist()))
    )
    neighbours_df = nearest_neighbours(df, df, recall=0.05, trees=2, tile_values=1000)
    assert (
        neighbours_df.select("query_id", "vec_id").distinct().count()
        == neighbours_df.count()
        == 300 * 10
    )


def test_ignores_invalid_vectors(spark):
    valid_points = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [1.0, 0.0]}
    invalid_points = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = vectors(
        spark,
        [*valid_points.items(), *enumerate(invalid_points, 10), (None, [1.0, 1.0])],
    )
    actual = nearest_neighbours(df, df).orderBy("query_id", "rank").collect()
    assert list(map(tuple, actual)) == list(brute_force(valid_points, valid_points))


def test_returns_no_neighbours_for_empty_or_self_only_inputs(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(0, [1.0])])
    assert all(
        nearest_neighbours(*pair).isEmpty()
        for pair in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
