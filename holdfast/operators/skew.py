"""Hot key detection and salted joins for tables skewed by a key such as the guest account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import get_shuffle_partitions

HOT_KEY_MIN_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 50
SALT_COL = "_salt"


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Return the keys, including null, with roughly ``min_rows`` rows or more and at least half an average partition.

    This yields at most two hot keys per shuffle partition. Counts are estimated from a sample, which only
    affects how work is distributed, never the query result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    avg_partition_rows = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(df.sparkSession)
    hot_key_counts = key_counts.where(
        (F.col("count") >= min_rows * fraction)
        & (F.col("count") >= avg_partition_rows / 2)
    )
    return [
        row[key]
        for row in sorted(hot_key_counts.collect(), key=lambda row: -row["count"])
    ]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Like ``isin``, except that null matches None and the result is never null."""
    return F.coalesce(
        F.col(key).isin([value for value in values if value is not None]), F.lit(False)
    ) | (F.col(key).isNull() & F.lit(None in values))


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Left join to a lookup table with unique keys, salting ``hot_keys`` to spread their rows across partitions."""
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    n_salts = get_shuffle_partitions(df.sparkSession)
    is_hot_key = null_safe_isin(key, hot_keys)
    salted = df.withColumn(
        SALT_COL, F.when(is_hot_key, F.pmod(F.hash(*df.columns), n_salts)).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    return salted.join(
        lookup_df.withColumn(SALT_COL, F.explode(salts)), [key, SALT_COL], "left"
    ).drop(SALT_COL)
