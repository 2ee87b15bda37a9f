import math

import numpy as np
import pytest

from tests.llm.samples import read_parquet_rows, make_partitioned_df
from tillhouse.llm import queries
from tillhouse.llm.centroids import Centroids
from tillhouse.llm.neighbours import build_index, nearest_neighbours
from tillhouse.llm.vectors import select_valid_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, k=20) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    neighbours = []
    for query_index in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(vectors * vectors[query_index], axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        neighbours += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(order[order != query_index][:k], 1)
        ]
    return sorted(neighbours)


def compute_recall(actual, expected) -> float:
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[
        rng.integers(40, size=num_vectors)
    ] + 0.2 * rng.normal(size=(num_vectors, 16))


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    expected = brute_force_knn(
        read_parquet_rows(sf_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, sf_dir).collect(), expected)
        >= 0.95
    )


def test_recall_holds_beyond_calibration_sample_with_varying_norms(spark):
    rows = list(
        enumerate(
            (
                make_clustered_vectors(12_000)
                * np.random.default_rng(1).uniform(0.3, 3, (12_000, 1))
            ).tolist()
        )
    )
    vectors = make_partitioned_df(spark, rows, VECTOR_SCHEMA)
    assert (
        compute_recall(
            nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect(),
            brute_force_knn(rows),
        )
        >= 0.92
    )


def test_posting_lists_are_balanced_and_graph_search_probes_few_nearby_lists():
    points = make_clustered_vectors(6400).astype(np.float32)
    centroids = Centroids.fit(points, 200, seed=0)
    assignments = np.concatenate(centroids.homes(points, replicas=1, boundary=1))
    assert np.bincount(assignments).max() < 4 * 32
    assert (
        1
        < np.mean(
            [
                len(list_ids)
                for list_ids in centroids.homes(points, replicas=4, boundary=1.1)
            ]
        )
        < 4
    )
    probed_lists = [
        centroids.select(point, 1.2, np.ones(200, bool)) for point in points[:300]
    ]
    assert (
        np.mean(
            [
                assigned_id in list_ids
                for assigned_id, list_ids in zip(assignments, probed_lists)
            ]
        )
        > 0.97
    )
    assert np.mean([len(list_ids) for list_ids in probed_lists]) < 10


def test_exhaustive_search_in_small_tiles_is_exact_with_many_duplicate_vectors(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = select_valid_vectors(
        make_partitioned_df(spark, rows, VECTOR_SCHEMA), "vec_id", "embedding"
    )
    actual = build_index(vectors).search(
        vectors.filter("id % 20 = 0"), 20, math.inf, tile_values=16 * 30
    )
    assert sorted(actual.collect()) == brute_force_knn(rows)


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, None),
        (2, [0.0, -0.0]),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
    ]
    rows += [
        (6, []),
        (None, [9.0, 9.0]),
        (7, [3.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (8, [-1.0, 0.0]),
        (20, None),
    ]
    vectors = make_partitioned_df(spark, rows, VECTOR_SCHEMA)
    actual = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    assert sorted(actual.collect()) == [(0, 1, 7, 3.0), (0, 2, 9, 3.0), (0, 3, 8, -1.0)]


@pytest.mark.parametrize(
    "stored_rows, asked_rows", [([], [(0, [1.0, 2.0])]), ([(0, [1.0])], [])]
)
def test_empty_input(spark, stored_rows, asked_rows):
    assert (
        nearest_neighbours(
            make_partitioned_df(spark, stored_rows, VECTOR_SCHEMA),
            make_partitioned_df(spark, asked_rows, VECTOR_SCHEMA),
        ).collect()
        == []
    )
