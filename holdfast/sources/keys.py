"""Key lookups that avoid shuffling the stored rows.

Join keys are nullable. Spark rewrites a null-safe comparison as a join on derived expressions rather
than the key columns, which prevents a bucketed join. Rows are therefore bucketed and joined on a
non-null hash of the key, and the keys themselves are compared to rule out hash collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_HASH_COL = "_key_hash"
MAX_LISTED_KEYS = 4096


def with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.withColumn(KEY_HASH_COL, F.xxhash64(*key))


def bucket_pruning_filter(keys: DataFrame, key: Sequence[str]) -> Column:
    """Build a predicate matching at least the rows with these keys. Enables bucket pruning for small key sets."""
    hashes = (
        with_key_hash(keys, key)
        .select(KEY_HASH_COL)
        .limit(MAX_LISTED_KEYS + 1)
        .collect()
    )
    if len(hashes) > MAX_LISTED_KEYS or not hashes:
        return F.lit(bool(hashes))
    return F.expr(
        f"{KEY_HASH_COL} IN ({', '.join(f'{value}L' for (value,) in hashes)})"
    )


def filter_by_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    use_broadcast: bool = False,
) -> DataFrame:
    """Semi- or anti-join ``rows`` on ``KEY_HASH_COL``, without shuffling or sorting them if bucketed by it.

    Set ``use_broadcast`` only after checking that the keys in ``lookup_df`` are small enough to broadcast.
    Otherwise they are shuffled to the matching buckets.
    """
    keys = lookup_df.select(
        F.xxhash64(*key).alias("_other_hash"),
        F.array(F.struct(*key)).alias("_other_key"),
    )
    join_condition = (F.col(KEY_HASH_COL) == F.col("_other_hash")) & F.array_contains(
        "_other_key", F.struct(*key)
    )
    return rows.join(
        keys.hint("broadcast" if use_broadcast else "shuffle_hash"), join_condition, how
    )
