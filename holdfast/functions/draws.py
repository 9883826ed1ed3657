"""Deterministic random sampling based only on a seed and a row key.

Spark's ``rand`` and ``randomSplit`` depend on partitioning and row order. Hashing the key
instead makes each row's value reproducible across clusters and retries, and independent of
other rows. The ``u`` parameter is a sample from ``uniform``.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnOrName, flag

DEFAULT_SEED = 42
DOUBLE_BITS = 53


def uniform(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from [0, 1). Different salts give independent samples."""
    key_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), key)
    return F.shiftrightunsigned(key_hash, 64 - DOUBLE_BITS) / float(2**DOUBLE_BITS)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Sample an integer between ``low`` and ``high``, inclusive."""
    return (F.floor(u * (high - low + 1)) + low).cast("int")


def uniform_date(u: Column, first: dt.date, last: dt.date) -> Column:
    """Sample a date between ``first`` and ``last``, inclusive."""
    return F.date_add(F.lit(first), uniform_int(u, 0, (last - first).days))


def choice(u: Column, values: Sequence) -> Column:
    """Sample one of ``values`` with equal probability."""
    return F.get(F.lit(list(values)), uniform_int(u, 0, len(values) - 1))


def weighted_choice(u: Column, weights: Mapping) -> Column:
    """Sample a key of ``weights`` with probability proportional to its weight."""
    total = sum(weights.values())
    *leading, last = weights
    branches = (
        F.when(u < bound / total, value)
        for value, bound in zip(leading, accumulate(weights.values()))
    )
    return F.coalesce(*branches, F.lit(last))


def exponential_amount(u: Column, mean: float, minimum: float) -> Column:
    """Return ``minimum`` plus an exponential sample with the given mean, rounded to cents."""
    return F.rint((minimum - mean * F.log1p(-u)) * 100) / 100


def bernoulli(u: Column, probability: Column | float) -> Column:
    """Return 1 with the given probability, otherwise 0."""
    return flag(u < probability)


def format_padded_id(number: Column, prefix: str, width: int) -> Column:
    """Format an id as ``prefix`` plus the number, zero-padded to at least ``width`` digits and never truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )
