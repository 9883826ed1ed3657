import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations
from unittest import mock

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from holdfast.llm.columns import row_key
from holdfast.llm.components import connected_components
from holdfast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from holdfast.llm.joins import BLOOM_FILTER_WORDS, select_rows_by_key
from holdfast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_components,
    assign_lsh_buckets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    split_words,
)


def reference_exact_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for text, members in groups.items():
        for rank, (*_, doc_id) in enumerate(members := sorted(members)):
            yield doc_id, members[0][2], len(members), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[tuple], max_distance: int
) -> list:
    """Return the smallest ID in the component of each ``(id, fingerprint)``, using all-pairs comparison."""
    components = [{i} for i in range(len(fingerprints))]
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(fingerprints), 2):
        if components[i] is not components[j] and (a ^ b).bit_count() <= max_distance:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        min({fingerprints[i][0] for i in component} - {None}, default=None)
        for component in components
    ]


def reference_near_duplicate_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    return [
        (i, f"{value:016x}", root)
        for (i, value), root in zip(
            fingerprints, reference_connected_components(fingerprints, 3)
        )
    ]


def test_index_persists_across_batches_and_replay_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    first_batch = make_documents_df(spark, [(5, "a"), (6, "b")])
    second_batch = make_documents_df(spark, [(1, " a "), (2, "c"), (3, "c")])
    find_exact_duplicates(first_batch, DigestIndex(spark, index_dir, buckets=3))
    for _ in range(2):
        actual = find_exact_duplicates(
            second_batch, DigestIndex(spark, index_dir, buckets=50)
        )
        assert to_sorted_tuples(actual.drop("digest")) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    assert (
        spark.read.parquet(index_dir).count() == 3
        and DigestIndex(spark, index_dir).buckets == 3
    )
    assert to_sorted_tuples(
        drop_exact_duplicates(second_batch, DigestIndex(spark, index_dir)).select(
            "doc_id"
        )
    ) == [(2,)]


@pytest.mark.parametrize("buckets", [None, 2, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_digests(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=3)
    for start_id in (0, 40):
        find_exact_duplicates(
            make_documents_df(
                spark, [(i, f"text {i}") for i in range(start_id, start_id + 40)]
            ),
            index,
        )
    index.compacted(str(tmp_path / "compact"), buckets)
    compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "compact").glob("*.parquet")
    ]
    non_empty_files = list(filter(None, digests_per_file))
    assert (
        len(non_empty_files) == (buckets or 3) and sum(map(len, non_empty_files)) == 80
    )
    assert all(digests == sorted(digests) for digests in non_empty_files)
    actual = find_exact_duplicates(
        make_documents_df(spark, [(100, "text 7"), (101, "text77"), (102, "new")]),
        compacted_index,
    )
    assert to_sorted_tuples(actual.select("doc_id", "keep_id")) == [
        (100, 7),
        (101, 77),
        (102, 102),
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    digests = (
        find_exact_duplicates(make_documents_df(spark, EDGE_CASE_ROWS[:2]), index)
        .select("digest")
        .checkpoint()
    )
    with index.table() as table:
        plan = (
            index.unseen(table, digests)._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_batch_of_new_texts_reads_index_once_and_appends_one_file_per_bucket(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    find_exact_duplicates(
        make_documents_df(spark, [(i, f"text {i}") for i in range(40)]), index
    )
    with mock.patch.object(spark, "table", wraps=spark.table) as table_spy:
        actual = find_exact_duplicates(
            make_documents_df(spark, [(i, f"text {i}") for i in range(40, 80)]), index
        )
    assert (
        table_spy.call_count == 1
        and len(list((tmp_path / "index").glob("*.parquet"))) == 6
    )
    assert to_sorted_tuples(actual.select("doc_id", "keep_id")) == to_sorted_tuples(
        (i, i) for i in range(40, 80)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, tmp_path):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    exact_deduped = drop_exact_duplicates(
        docs, DigestIndex(spark, str(tmp_path / "index"))
    )
    near_deduped = drop_near_duplicates(docs)
    assert exact_deduped.columns == near_deduped.columns == docs.columns
    assert to_sorted_tuples(exact_deduped.select("doc_id")) == to_sorted_tuples(
        (row[0],) for row in reference_exact_groups(EDGE_CASE_ROWS) if row[3]
    )
    assert to_sorted_tuples(near_deduped.select("doc_id")) == to_sorted_tuples(
        (i,) for i in (1, 3, 6, 7, 8, 8, None, -9, 2**40)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_docs = make_documents_df(spark, [])
    index = DigestIndex(spark, str(tmp_path / "index"))
    results = [
        find_exact_duplicates(empty_docs, index),
        drop_exact_duplicates(empty_docs, index),
        find_near_duplicates(empty_docs),
        drop_near_duplicates(empty_docs),
    ]
    assert [result.count() for result in results] == [0] * 4


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 2048), (1, 2048), (3, 2048), (3, 8), (6, 2048)]
)
def test_lsh_matches_brute_force_across_distances_and_skewed_buckets(
    spark, session_settings, distance, bucket_rows
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng, values = random.Random(distance), set()

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(300):
        values |= {
            value := rng.getrandbits(64),
            flip_random_bits(value, rng.choice([distance, distance + 1])),
        }
    values |= {
        flip_random_bits(2**63, rng.randint(0, distance + 1)) for _ in range(300)
    }
    fingerprints = list(enumerate(rng.sample(sorted(values), len(values))))
    rows = [((i, value - (value >> 63 << 64)),) for i, value in fingerprints]
    nodes = spark.createDataFrame(rows, "node struct<id: long, fingerprint: long>")
    actual = find_near_duplicate_components(nodes, distance, bucket_rows).select(
        "node.id", F.col("root.id").alias("root")
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (i, root)
        for i, root in enumerate(reference_connected_components(fingerprints, distance))
        if i != root
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_skewed_buckets_are_split_with_fixed_fanout_per_fingerprint(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("holdfast.llm.simhash.MAX_BROADCAST_BYTES", max_broadcast_bytes)
    skewed_fingerprint = F.shiftrightunsigned(F.xxhash64("id"), 32).alias("fingerprint")
    entries = assign_lsh_buckets(
        spark.range(20_000).select(F.struct("id", skewed_fingerprint).alias("node")),
        3,
        bucket_rows=1024,
    )
    max_bucket_size, n_entries = (
        entries.groupBy("bucket").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_bucket_size < 150 and n_entries == 20_000 * (12 + 4 * 4)


@pytest.mark.parametrize(
    "filter_words", [1, BLOOM_FILTER_WORDS], ids=["full filter", "sparse filter"]
)
def test_selects_one_row_per_key_regardless_of_bloom_filter_saturation(
    spark, filter_words
):
    rows = [(i, f"text {i}") for i in range(300)] + [
        (3, "text 3"),
        (4, "text 4"),
        (None, None),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    keys = docs.select(row_key("doc_id", "text").alias("key"))
    selected_docs = select_rows_by_key(
        docs,
        keys,
        keys.where("key.no_id OR key.id % 2 = 0").distinct(),
        "doc_id",
        "text",
        filter_words,
    )
    assert selected_docs.dtypes == docs.dtypes
    assert to_sorted_tuples(selected_docs.select("doc_id", "text")) == to_sorted_tuples(
        [*rows[:300:2], (None, None)]
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, i) for i in range(100, 200)]
        + [(500, 500), (3, 2)]
    )
    expected = [(i, 0) for i in range(1, 41)] + [
        (i, 100) for i in (*range(101, 200), 999)
    ]
    assert to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == to_sorted_tuples(expected)
