import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from holdfast.llm.top_k import SortedLists, search_no_random_access, search_top_k
from holdfast.llm.vectors import quantise
from tests.llm.support import to_sorted_tuples, make_vectors_df


def brute_force_top_k(queries: dict, candidates: dict, k: int):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        )


@pytest.mark.parametrize("largest", [1, 40, 10**5, 10**9])
def test_top_k_is_exact_with_ties_across_magnitudes(largest):
    rng = np.random.default_rng(largest)
    queries, candidates = (
        rng.integers(-largest, largest + 1, (n, 6)) for n in (150, 300)
    )
    candidates[100:200], queries[0] = candidates[100], 0
    top_indices, _ = search_no_random_access(queries, candidates, 7)
    assert (
        np.sort(top_indices)
        == np.sort(np.argsort(-(queries @ candidates.T), kind="stable")[:, :7])
    ).all()


def test_search_terminates_early_when_remaining_candidates_cannot_reach_top_k():
    candidates = np.random.default_rng(0).integers(0, 5, (1600, 4))
    candidates[[7, 8, 9]] += 100
    top_indices, depths = search_no_random_access(
        np.array([[1, 2, 3, 4]]), candidates, 3
    )
    assert sorted(top_indices[0]) == [7, 8, 9] and depths.tolist() == [3]


def test_first_pass_prunes_most_dense_vector_pairs():
    rng = np.random.default_rng(0)
    queries, candidates = (np.floor(rng.normal(0, 8, (n, 64))) for n in (50, 20_000))
    sorted_lists = SortedLists(candidates, 20)
    assert len(sorted_lists.first_contenders(queries)[0]) < 0.02 * len(queries) * len(
        candidates
    )
    top_indices, depths = sorted_lists.search(queries)
    assert (
        top_indices
        == np.sort(np.argsort(-(queries @ candidates.T), kind="stable")[:, :20])
    ).all()
    assert depths.max() < len(candidates)


def test_blocked_search_matches_brute_force_on_skewed_vectors(spark):
    rng = random.Random(0)
    candidates = {
        i: [3, 3, 3] if i % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)]
        for i in range(-50, 150)
    }
    queries = {i: vector for i, vector in candidates.items() if i % 10 == 0}
    result_df = search_top_k(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, candidates.items()),
        5,
        query_block=8,
        candidate_block=60,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(queries, candidates, 5)
    )


def test_handles_edge_case_rows_fewer_than_k_candidates_and_empty_inputs(spark):
    df = make_vectors_df(
        spark,
        [
            (1, [1, 2]),
            (1, [1, 2]),
            (2, [3]),
            (2, [1]),
            (3, []),
            (4, None),
            (5, [1, None]),
            (None, [9, 9]),
        ],
    )
    valid_vectors = {1: [1, 2], 2: [3], 3: []}
    assert to_sorted_tuples(search_top_k(df, df)) == to_sorted_tuples(
        brute_force_top_k(valid_vectors, valid_vectors, 20)
    )
    assert to_sorted_tuples(search_top_k(df, df, 1, exclude_own=False)) == [
        (1, 1, 1, 5),
        (2, 1, 2, 9),
        (3, 1, 1, 0),
    ]
    assert (
        search_top_k(df.limit(0), df).count()
        == search_top_k(df, df.limit(0)).count()
        == 0
    )


def test_quantise_floors_finite_vectors_and_returns_null_otherwise(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        [2.0**127],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    quantised = [row[0] for row in df.select(quantise(F.col("embedding"))).collect()]
    assert quantised == [[32, -1, 63], [], [2**133], *[None] * 4]
