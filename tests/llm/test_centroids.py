import hashlib
import math
import random

import numpy as np
import pytest
from holdfast.llm.centroids import Centroids, fit_centroids
from tests.llm.lloyd import reference_kmeans, nearest
from tests.llm.support import to_sorted_tuples, make_vectors_df


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_centroids(rows: list[tuple], k: int, rounds: int) -> list[list[int]]:
    hash_ordered_rows = sorted(
        rows, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    return reference_kmeans(
        [vector for _, vector in rows],
        [vector for _, vector in hash_ordered_rows[:k]],
        rounds,
    )


@pytest.mark.parametrize("largest", [1, 3, 60, 10**6, 10**12, 2**62])
@pytest.mark.parametrize(("k", "width"), [(1, 4), (9, 1), (16, 2), (40, 8)])
def test_nearest_centroid_matches_brute_force(largest, k, width):
    rng = np.random.default_rng(k)
    vectors, centroids = (
        rng.integers(-largest, largest + 1, (n, width)) for n in (300, k)
    )
    centroids[-1], vectors[:k] = centroids[0], centroids
    actual = Centroids(centroids).nearest(vectors)
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(actual.clusters.tolist(), actual.distances.tolist())) == expected


def test_tie_at_pruning_bound_selects_lowest_cluster_index():
    mean_tie = np.array([[-1, -1], [1, 1]])
    deviation_tie = np.array([[-7, 7], [-1, 1]])
    for centroids, vector in ((mean_tie, [0, 0]), (deviation_tie, [-4, 4])):
        for ordered_centroids in (centroids, centroids[::-1]):
            assert Centroids(ordered_centroids).nearest(
                np.array([vector])
            ).clusters.tolist() == [0]


def test_mean_and_deviation_bounds_prune_centroids():
    scales = np.arange(0, 6400, 100)[:, None]
    separated_by_mean = Centroids(scales * np.ones(4, np.int64))
    assert (
        separated_by_mean.nearest(
            separated_by_mean.vectors + [1, -2, 3, 0]
        ).compared.tolist()
        == [1] * 64
    )
    separated_by_deviation = Centroids(scales * np.array([1, -1, 1, -1]))
    assert separated_by_deviation.nearest(
        np.array([[1, -1, 2, -2]])
    ).compared.tolist() == [1]


def test_kmeans_matches_reference_on_edge_cases_and_skewed_data(spark):
    rng = random.Random(0)
    rows = [
        (i, [-3, -3, -3] if i % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)])
        for i in range(-20, 100)
    ]
    rows += [rows[1], (rows[2][0], [0, 0, 0]), (None, [9, 9, 9])]
    vectors = make_vectors_df(
        spark,
        [
            *rows,
            (200, None),
            (201, [1, None, 1]),
            (202, [1, 1]),
            (203, []),
            (204, [1] * 4),
        ],
    )
    expected = reference_centroids(rows, k=8, rounds=4)
    centroids = fit_centroids(vectors, k=8, rounds=4, dimensions=3)
    assert centroids.vectors.tolist() == expected
    assert to_sorted_tuples(centroids.assign(vectors)) == to_sorted_tuples(
        (i, *nearest(vector, expected)) for i, vector in rows
    )


@pytest.mark.parametrize("k", [0, 10**6])
def test_rejects_out_of_range_cluster_count(spark, k):
    with pytest.raises(ValueError):
        fit_centroids(make_vectors_df(spark, []), k)
