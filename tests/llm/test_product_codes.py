import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from holdfast.llm.joins import with_group_total
from holdfast.llm.product_codes import Codebooks, BucketedMembers, train_codebooks
from tests.llm.lloyd import reference_kmeans, nearest
from tests.llm.support import to_sorted_tuples, make_vectors_df
from tests.support import collect_dicts


def split_subvectors(
    vector: list[int], n_subvectors: int, width: int
) -> list[list[int]]:
    padded = vector + [0] * (n_subvectors * width - len(vector))
    return [padded[start : start + width] for start in range(0, len(padded), width)]


def make_random_rows(n: int, dim: int) -> list[tuple]:
    """Generate random (id, vector) rows in which every third vector is identical."""
    rng = random.Random(0)
    return [
        (i, [5] * dim if i % 3 == 0 else [rng.randint(-9, 9) for _ in range(dim)])
        for i in range(n)
    ]


@pytest.mark.parametrize("largest", [1, 200, 10**5, 10**9, 2**62])
def test_nearest_centroids_are_exact_with_ties_across_magnitudes(largest):
    rng = np.random.default_rng(0)
    codebook, subvectors = (largest - rng.integers(0, 4, (n, 3)) for n in (20, 200))
    actual = Codebooks(codebook[None]).nearest(0, subvectors)
    assert actual.tolist() == [
        nearest(subvector, codebook.tolist())[0] for subvector in subvectors.tolist()
    ]


def test_edge_case_rows_match_reference_kmeans_and_decode_to_centroids(spark):
    rows = [
        *make_random_rows(120, 6),
        (1, [-9, 0, 0, 0, 0, 0]),
        (-1, [3]),
        (-1, [3]),
        (None, [1] * 6),
        (500, []),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (-5, None), (-4, [1, None])])
    subvectors = [
        split_subvectors(vector, 3, 2)
        for _, vector in sorted(rows, key=lambda row: (row[0] is None, row))
    ]
    expected = [
        reference_kmeans(list(subspace), list(subspace[:7]), rounds=4)
        for subspace in zip(*subvectors)
    ]
    codebooks = train_codebooks(vectors_df, positions=3, entries=7, rounds=4)
    assert codebooks.entries.tolist() == expected

    def reference_encode(vector: list[int]) -> tuple:
        codes, errors = zip(*map(nearest, split_subvectors(vector, 3, 2), expected))
        return (
            bytes(codes),
            sum(errors),
            [x for codebook, code in zip(expected, codes) for x in codebook[code]],
        )

    encoded_df = codebooks.encode(vectors_df).withColumn(
        "decoded", codebooks.decode(F.col("code"))
    )
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (i, *reference_encode(vector)) for i, vector in rows
    )


def test_migrates_only_reassigned_subvectors_and_reads_buckets_without_shuffle(
    spark, tmp_path, capsys
):
    rows = make_random_rows(300, 2)
    initial = Codebooks(np.array([[[5, 5], [-9, -9], [0, 0]]]))
    bucketed_members = BucketedMembers(
        spark, str(tmp_path / "members"), positions=1, width=2, owners=4
    )
    bucketed_members.settle(make_vectors_df(spark, rows).select("vector"), initial)
    updated = bucketed_members.updated(initial)
    initial_df = bucketed_members.table.read()
    bucketed_members.migrate(updated)

    expected = Counter()
    for _, subvector in rows:
        before, after = (
            nearest(subvector, codebooks.entries[0].tolist())[0]
            for codebooks in (initial, updated)
        )
        if before != after:
            expected.update({(before, *subvector): -1, (after, *subvector): 1})
    appended_df = spark.read.parquet(
        *set(bucketed_members.table.read().inputFiles()) - set(initial_df.inputFiles())
    )
    assert expected and to_sorted_tuples(
        appended_df.select("entry", "x0", "x1", "weight")
    ) == to_sorted_tuples((*member, weight) for member, weight in expected.items())

    hot_key_rows = collect_dicts(initial_df.where("entry = 0"))
    assert sum(member["x0"] == member["x1"] == 5 for member in hot_key_rows) <= 3
    assert len({member["salt"] for member in hot_key_rows}) > 8
    bucketed_members.members().explain()
    assert "Exchange" not in capsys.readouterr().out
    bucketed_members.totals().explain()
    (exchange,) = (
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    )
    assert "salt" not in exchange


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_group_totals_treat_null_keys_as_one_group(spark, max_broadcast_bytes):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), (7, 4), (7, 4), (8, 16)], "group int, row long"
    )
    totals_df = with_group_total(df, "group", "row", "sum", max_broadcast_bytes)
    assert to_sorted_tuples(totals_df) == to_sorted_tuples(
        [(None, 1, 3), (None, 2, 3), (7, 4, 8), (7, 4, 8), (8, 16, 16)]
    )


def test_rejects_codebook_too_large_for_one_byte_codes(spark):
    with pytest.raises(ValueError):
        train_codebooks(make_vectors_df(spark, []), entries=257)
