"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering (Qin and Xiao, 2018).

The 64 bits are split into a ring of m = d + 1 segments. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of l consecutive segments differs in at most l * d / m
bits. The first two segments of the chain form the shuffle key: the first must match exactly, and the
second may differ in one bit, so it matches once one of its parts is masked out. Longer chains prune the
candidate pairs within a bucket, and only the remaining pairs get the full Hamming distance check.

Oversized buckets are split. The bits that vary within a bucket are distributed round-robin over a new
ring of m segments, and any two near-duplicates again match on at least one of them. This repeats until
every bucket is small, so the number of comparisons is linear rather than quadratic in the row count.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from holdfast.execution import MAX_BROADCAST_BYTES, checkpoint, checkpoint_with_size
from holdfast.llm.columns import row_key, sanitize_text
from holdfast.llm.components import connected_components
from holdfast.llm.joins import attach, select_rows_by_key
from holdfast.llm.workers import map_batches, map_texts
from holdfast.operators.skew import find_hot_keys, skewed_lookup_join

SEED = 42
SHINGLES_PER_BLOCK = 2**15
PARTS_PER_SEGMENT = 4
MAX_BUCKET_ROWS = 1024
NULL_ID_SENTINEL = 2**63 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates, after ASCII lowercasing. A text shorter than one shingle is treated as a single shingle,
    and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hashes := b"".join(
        map(xxh64_digest, islice(shingles, SHINGLES_PER_BLOCK), repeat(SEED))
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Null and blank texts have
    fingerprint 0 and are matched like any other text. Long texts are not truncated, an empty input
    gives no rows, and other columns are not read, regardless of their names.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    groups = _group_by_fingerprint(fingerprints)
    roots = find_near_duplicate_components(groups.select("node"), max_distance)
    component_id = F.nullif(F.coalesce("root.id", "node.id"), F.lit(NULL_ID_SENTINEL))
    labels = groups.join(roots, "node", "left").select(
        "fingerprint", component_id.alias("component_id")
    )
    joined = attach(fingerprints, labels, "fingerprint", spread_by=F.col("key"))
    return joined.select(F.col("key.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``find_near_duplicates`` component.

    Other columns pass through regardless of their names, and an empty input stays empty.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    groups = _group_by_fingerprint(fingerprints)
    representatives = groups.join(
        find_near_duplicate_components(groups.select("node"), max_distance),
        "node",
        "left_anti",
    )
    return select_rows_by_key(
        docs,
        fingerprints.select("key"),
        representatives.select("first"),
        id_col,
        text_col,
    )


def find_near_duplicate_components(
    nodes: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Find the connected components of a ``node`` column of ``(id, fingerprint)`` with distinct fingerprints.

    Each task emits a spanning forest of the edges in its buckets rather than all matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    bucketed = (
        assign_lsh_buckets(nodes, max_distance, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    node_type = "struct<id: long, fingerprint: long>"
    edges = map_batches(
        bucketed,
        partial(_link_buckets, max_distance=max_distance),
        f"a {node_type}, b {node_type}",
    )
    return connected_components(edges)


def assign_lsh_buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``(id, fingerprint, start, bucket)`` rows such that any two near-duplicates share a bucket.

    No bucket exceeds ``bucket_rows`` rows, unless so few bits vary within it that all its pairs match.
    """
    entries = nodes.select(
        "node.*", F.inline(_bucket_keys(F.col("node.fingerprint"), max_distance))
    )
    final_dfs = []
    while True:
        oversized, size_bytes = checkpoint_with_size(
            _find_oversized_buckets(entries, max_distance, bucket_rows)
        )
        if not size_bytes:
            return reduce(DataFrame.unionByName, final_dfs, entries)
        if size_bytes <= MAX_BROADCAST_BYTES:
            joined = entries.join(F.broadcast(oversized), "bucket", "left")
        else:
            joined = skewed_lookup_join(
                entries, oversized, "bucket", find_hot_keys(entries, "bucket")
            )
        final_dfs.append(joined.where(F.col("ring").isNull()).drop("ring"))
        exploded = joined.withColumn("segment", F.explode("ring"))
        bucket = F.xxhash64(
            "bucket", "segment", F.col("fingerprint").bitwiseAND(F.col("segment"))
        )
        entries = checkpoint(
            exploded.select("id", "fingerprint", "start", bucket.alias("bucket"))
        )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        return np.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )

    simhash = map_texts(
        docs.sparkSession, sanitize_text(text_col), fingerprint_batch, "long"
    )
    return checkpoint(
        docs.select(
            row_key(id_col, text_col).alias("key"), simhash.alias("fingerprint")
        )
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint, so that exact duplicates collapse into a single graph node."""
    groups = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    node = F.struct(
        F.coalesce("first.id", F.lit(NULL_ID_SENTINEL)).alias("id"), "fingerprint"
    )
    return checkpoint(groups.withColumn("node", node))


def _segment_bit_positions(max_distance: int) -> list[np.ndarray]:
    """Return the bit positions of each segment."""
    return np.array_split(np.arange(64), max_distance + 1)


def _mask(*segments: np.ndarray) -> int:
    """Return the bitmask covering the segments as a signed 64-bit integer."""
    mask = sum(1 << bit for bit in set(np.concatenate(segments).tolist()))
    return mask - (mask >> 63 << 64)


def _bucket_keys(simhash: Column, max_distance: int) -> Column:
    """Return a fingerprint's ``(start, bucket)`` keys, one per start segment and masked-out part of the next."""
    ring = _segment_bit_positions(max_distance)
    keys = []
    for start, segment in enumerate(ring):
        next_segment = ring[(start + 1) % len(ring)]
        for part in np.array_split(
            next_segment, min(PARTS_PER_SEGMENT, len(next_segment))
        ):
            masked = simhash.bitwiseAND(
                F.lit(_mask(segment, np.setdiff1d(next_segment, part))).cast("long")
            )
            keys.append(
                F.struct(
                    F.lit(start).alias("start"),
                    F.xxhash64(F.lit(len(keys)), masked).alias("bucket"),
                )
            )
    return F.array(*keys)


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each bucket that must be split, with the segment bitmasks of its new ``ring``."""
    varying, m = F.col("varying"), max_distance + 1
    diff_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), diff_mask.alias("varying")
    )
    all_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.call_function("shiftleft", F.expr("1L"), i),
    )
    varying_bits = F.filter(all_bits, lambda bit: varying.bitwiseAND(bit) != 0)

    def build_mask(segment_index: Column) -> Column:
        segment_bits = F.filter(varying_bits, lambda _, i: i % m == segment_index)
        return F.aggregate(
            segment_bits, F.expr("0L"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    oversized = bucket_stats.where(
        (F.col("n") > bucket_rows) & (F.bit_count(varying) > max_distance)
    )
    return oversized.select(
        "bucket",
        F.transform(F.sequence(F.lit(0), F.lit(m - 1)), build_mask).alias("ring"),
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket. Each batch's last bucket is buffered, as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = [rows[last_bucket_start:]]
        yield _spanning_forest(rows[:last_bucket_start], max_distance)
    yield from (_spanning_forest(rows, max_distance) for rows in pending)


def _spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest-id node of its component within these buckets."""
    ids, fingerprints, starts, buckets = (
        rows[name].to_numpy() for name in ("id", "fingerprint", "start", "bucket")
    )
    ring = _segment_bit_positions(max_distance)
    m = len(ring)
    chain_masks = [
        np.array([_mask(*(ring * 2)[start : start + length]) for start in range(m)])
        for length in range(2, m)
    ]

    order = np.lexsort((fingerprints, ids))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    parents = np.arange(len(order))
    left = np.arange(len(order))
    offset = 1
    while len(left := left[left + offset < len(order)]):
        left = left[buckets[left] == buckets[left + offset]]
        candidates = left[parents[ranks[left]] != parents[ranks[left + offset]]]
        for length, masks in enumerate(chain_masks, start=2):
            distances = _bit_count(
                (fingerprints[candidates] ^ fingerprints[candidates + offset])
                & masks[starts[candidates]]
            )
            candidates = candidates[distances <= length * max_distance // m]
        candidates = candidates[
            _bit_count(fingerprints[candidates] ^ fingerprints[candidates + offset])
            <= max_distance
        ]
        _union_sets(parents, ranks[candidates], ranks[candidates + offset])
        offset += 1

    nodes = pa.StructArray.from_arrays(
        [ids[order], fingerprints[order]], ["id", "fingerprint"]
    )
    non_roots = np.flatnonzero(parents != np.arange(len(order)))
    return pa.record_batch(
        {"a": nodes.take(non_roots), "b": nodes.take(parents[non_roots])}
    )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
