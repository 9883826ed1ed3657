"""Exact deduplication against a persistent digest index, using only DataFrame and SQL operations.

Texts are duplicates if they are identical after removing all ASCII whitespace. The index stores the
SHA-256 digest of each text seen so far and the id of its canonical row. It is a Parquet table
bucketed and sorted by digest, so joins shuffle only the new batch and never the index.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.llm.columns import row_key, sanitize_text
from holdfast.llm.joins import attach, select_rows_by_key
from holdfast.sources.files import create_text, exists, read_text, unique_name

WHITESPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text with its whitespace removed."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """A digest index stored in ``folder``, created if it does not exist. Concurrent writers are not supported.

    ``buckets`` applies only when the index is created, and defaults to the session's shuffle
    partition count. Use about one bucket per ten million expected distinct texts.
    Each batch appends one sorted file per bucket, and ``compacted`` merges them into one.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, self.folder = spark, folder
        bucket_count_path = f"{folder}/_buckets"
        if not exists(spark, bucket_count_path):
            create_text(
                spark,
                bucket_count_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(read_text(spark, bucket_count_path))

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index as an external table and yield its name. On exit, drop the table but keep its files."""
        name = unique_name("digest_index").replace("-", "_")
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def unseen(self, table: str, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(
            self.spark.table(table).hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> DataFrame:
        """Append new ``(digest, keep_id)`` rows to the index, and return all input rows with the indexed ``keep_id``.

        ``digests`` should be materialized. The index is scanned again only to look up the ids of existing digests.
        """
        with self.table() as table:
            resolved_df = new_df = checkpoint(self.unseen(table, digests))
            if new_df.count() < digests.count():
                existing_df = digests.drop("keep_id").join(
                    self.spark.table(table).hint("merge"), "digest"
                )
                resolved_df = new_df.unionByName(checkpoint(existing_df))
            new_df.select("digest", "keep_id").write.insertInto(table)
            return resolved_df

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Compact the digests into a new index in ``folder``, with one sorted file per bucket.

        Pass ``buckets`` to rebucket an index that has grown too large. The source index is not modified,
        and an interrupted compaction is safe to retry.
        """
        target = DigestIndex(self.spark, folder, buckets or self.buckets)
        with self.table() as source_table, target.table() as target_table:
            target.unseen(target_table, self.spark.table(source_table)).repartition(
                target.buckets, "digest"
            ).write.insertInto(target_table)
        return target


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add a batch to the index and return ``(id, keep_id, group_size, kept, digest)`` for each of its rows.

    A text indexed by an earlier batch retains its canonical row. Otherwise the row with the most code
    points is kept, with ties broken by smallest id, nulls last. ``group_size`` is the number of equal texts
    in this batch. Null, empty and whitespace-only texts are all equal. Exactly one of a set of identical
    rows is kept. An empty batch yields no rows. The operation is idempotent, so a failed batch can be retried.
    Long texts are hashed without truncation. Other columns are not read, so their names cannot collide.
    """
    digests = _compute_digests(docs, id_col, text_col)
    joined = attach(
        digests, _group_by_digest(digests, index), "digest", spread_by=F.col("row")
    )
    is_canonical = (F.col("row") == F.col("best.row")) & F.col("key.id").eqNullSafe(
        F.col("keep_id")
    )
    return joined.select(
        F.col("key.id").alias(id_col),
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add a batch to the index and return the full rows that ``find_exact_duplicates`` marks as kept.

    Other columns pass through regardless of their names. An empty input yields no rows.
    """
    digests = _compute_digests(docs, id_col, text_col)
    canonical_df = _group_by_digest(digests, index).where(
        F.col("best.key.id").eqNullSafe(F.col("keep_id"))
    )
    return select_rows_by_key(
        docs, digests.select("key"), canonical_df.select("best.key"), id_col, text_col
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Compute digests and row keys in a single scan of the texts, so later stages shuffle only a few dozen bytes per row."""
    text = sanitize_text(text_col)
    return checkpoint(
        docs.select(
            text_digest(text).alias("digest"),
            (-F.length(text)).alias("shortness"),
            row_key(id_col, text_col).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _group_by_digest(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Aggregate to one row per digest and update the index. Duplicates are combined map-side before the shuffle."""
    best = F.min(F.struct("shortness", "key", "row"))
    groups = digests.groupBy("digest").agg(
        best.alias("best"), F.count("*").alias("group_size")
    )
    return index.add(checkpoint(groups.withColumn("keep_id", F.col("best.key.id"))))
