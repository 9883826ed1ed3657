"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``num_folds``. Null ids go to fold 0."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % num_folds


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids. Keys sort by id, nulls last."""
    doc_id = F.col(id_col).cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` (cumulative sum by default).

    Each pass doubles the range that an element covers, so the scan is O(n log n).
    Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))
