"""Tests for approximate nearest neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spokecast.llm import neighbours
from spokecast.llm.kmeans_tree import KMeansTree, l2_normalize
from spokecast.llm.neighbours import build_index
from spokecast.sources.tables import create_dataframe
from tests.compare import rows


def embeddings(spark, vectors):
    df = create_dataframe(spark, vectors, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.selectExpr("*", "1 AS vector", "2 AS leaf", "3 AS cell", "4 AS score")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(5)
    return rng.normal(size=(40, 16))[np.arange(count) % 40] + rng.normal(
        0, 0.4, (count, 16)
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = l2_normalize(generate_clustered_vectors(2000))
    tree = KMeansTree.fit(vectors, branching=4, leaf_rows=20)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 20
    for vector, leaf in zip(vectors[:20], leaves, strict=False):
        visited = list(tree.best_bins_first(vector))
        assert visited[0] == leaf and sorted(visited) == sorted(set(leaves))


def test_probing_few_leaves_reaches_recall_on_held_out_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERY_BLOCK", 100)
    vectors = generate_clustered_vectors(3000)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(
        df, branching=8, leaf_rows=8, sample_values=16 * 1000, cell_rows=200
    )
    assert index.rows.count() == len(vectors)
    calibration = index.calibrate(df.where("vec_id >= 1500"), k=5)
    assert (
        1 < calibration.visits < calibration.leaves / 4 and calibration.recall >= 0.95
    )

    result_pdf = index.search(
        df.where("vec_id < 1500"), 5, calibration.visits
    ).toPandas()
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T - 9 * np.eye(len(vectors))
    assert len(result_pdf) == 5 * 1500
    np.testing.assert_allclose(
        result_pdf["score"], cosines[result_pdf["query_id"], result_pdf["vec_id"]]
    )
    assert (
        result_pdf["score"] >= np.sort(cosines)[result_pdf["query_id"], -5] - 1e-12
    ).mean() > 0.93


def test_duplicate_vectors_are_spread_across_cells_and_ties_break_by_id(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, cell_rows=50)
    assert max(count for _, count in rows(index.rows.groupBy("cell").count())) < 100
    result_df = index.search(df.where("vec_id = 6"), 4, visits=1)
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [(1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [3.0, 4.0]), (3, [-1.0, 0.0])]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    index = build_index(df, leaf_rows=1)
    assert rows(index.search(df, 5, visits=1)) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    df = embeddings(spark, vectors)
    index = build_index(df)
    assert rows(index.search(df, 5, index.calibrate(df, 5).visits)) == []
