"""Skew-resistant joins for data with hot keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import MAX_BROADCAST_BYTES, checkpoint, checkpoint_with_size
from holdfast.llm.columns import row_key
from holdfast.sources.files import unique_name

NUM_SALTS = 4096
# Sized so that the Bloom filter's 64-bit words and their indices use half of the broadcast limit.
BLOOM_FILTER_WORDS = MAX_BROADCAST_BYTES // 32
BITS_PER_KEY = 3


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Column,
    num_salts: int = NUM_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Run a salted many-to-one join of ``df`` to ``lookup_df``. Both inputs should be materialized.

    Rows are salted by a hash of ``spread_by``. Each lookup row is replicated only for the salts that occur,
    so a key with one row needs one copy and a hot key is spread over up to ``num_salts`` tasks.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated = salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "salt"], how).drop("salt")


def with_group_total(
    df: DataFrame,
    group_col: str,
    value_col: str,
    total_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``total_col``, the sum of ``value_col`` per ``group_col``. Null keys form their own group.

    A window function would send each group to a single task. Instead, the sums are broadcast if their
    measured size fits the limit, with a salted join as the fallback.
    """
    keyed_df = checkpoint(
        df.select(F.struct(group_col).alias("group"), F.struct("*").alias("row"))
    )
    sums, size_bytes = checkpoint_with_size(
        keyed_df.groupBy("group").agg(F.sum(F.col("row")[value_col]).alias("sum"))
    )
    if size_bytes <= max_broadcast_bytes:
        joined = keyed_df.join(F.broadcast(sums), "group")
    else:
        joined = attach(keyed_df, sums, "group", spread_by=F.col("row"))
    return joined.select("row.*", F.col("sum").alias(total_col))


def select_rows_by_key(
    docs: DataFrame,
    all_keys: DataFrame,
    selected_keys: DataFrame,
    id_col: str,
    text_col: str,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return one full row of ``docs`` per key in ``selected_keys``. ``all_keys`` holds the ``row_key`` of every row.

    Most rows are selected and unique, so they need no shuffle. Rejected and duplicate keys go into a
    bounded-size Bloom filter, and only rows that match it are shuffled for an exact check. An undersized
    filter shuffles more false positives but does not change the result.
    """
    key_col, word_col, mask_col = (
        unique_name(name).replace("-", "_") for name in ("key", "word", "mask")
    )
    flagged_keys = (
        all_keys.toDF(key_col)
        .withColumn("wins", F.lit(False))
        .union(selected_keys.toDF(key_col).withColumn("wins", F.lit(True)))
    )
    key_stats = flagged_keys.groupBy(key_col).agg(
        F.max("wins").alias("wins"), F.count_if(~F.col("wins")).alias("rows")
    )
    keys_to_check = checkpoint(key_stats.where(~F.col("wins") | (F.col("rows") > 1)))

    key_hash = F.xxhash64(key_col)
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    key_bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        ),
    )
    word_index = F.pmod(key_hash, F.lit(filter_words)).alias(word_col)
    bloom_filter = keys_to_check.groupBy(word_index).agg(
        F.bit_or(key_bits).alias(mask_col)
    )

    probed = docs.withColumn(key_col, row_key(id_col, text_col)).select("*", word_index)
    probed = probed.join(F.broadcast(bloom_filter), word_col, "left")
    is_hit = F.col(mask_col).bitwiseAND(key_bits).eqNullSafe(key_bits)
    verified = (
        probed.where(is_hit)
        .dropDuplicates([key_col])
        .join(keys_to_check.where("NOT wins").select(key_col), key_col, "left_anti")
    )
    return (
        probed.where(~is_hit)
        .drop(key_col, word_col, mask_col)
        .union(verified.drop(key_col, word_col, mask_col))
    )
